from slowfleet.operators.counters import with_workload_metrics
from slowfleet.operators.settings import (
    clean_settings,
    find_missing_settings,
    profile_servers,
    get_statistics_sampling,
)
from tests.support import (
    START_TIME,
    at,
    create_df,
    collect_sorted_rows,
    run,
    make_setting_rows,
)

# Pairs of (version, innodb_version, show_compatibility_56) and the expected (is_mariadb, supported, counter_source).
PROFILE_CASES = [
    (("5.6.51", "5.6.51", None), (False, True, "information_schema")),
    (("5.7.38-log", "5.7.38", "0"), (False, True, "performance_schema")),
    (("5.7.38-41", "5.7.38-41", "1"), (False, True, "information_schema")),
    (("5.7.38", "5.7.38", None), (False, True, "information_schema")),
    (("8.0.29", "8.0.29", None), (False, True, "performance_schema")),
    (("10.6.8-mariadb", "10.6.8", None), (True, True, "information_schema")),
    (("10.2.44-MariaDB", "5.7.38", None), (True, True, "information_schema")),
    (("5.5.62", "5.5.62", None), (False, False, None)),
    ((None, None, None), (False, False, None)),
]
# Expected metrics are calculated by hand. Uptime is 1000 seconds unless a case overrides it.
METRIC_CASES = [
    (
        "5.6",
        {"Com_select": 900, "Qcache_hits": 100},
        {"select_rate": 1.0, "qchit_ratio": 10.0},
    ),
    ("5.6", {"Com_select": 900}, {"select_rate": 0.9, "qchit_ratio": 0.0}),
    ("8.0", {"statement/sql/select": 900}, {"select_rate": 0.0}),
    (
        "8.0",
        {
            "statement/sql/insert": 200,
            "statement/sql/insert_select": 50,
            "Com_insert": 1,
        },
        {"insert_rate": 0.25},
    ),
    (
        "5.6",
        {"Com_update": 120, "Com_update_multi": 5, "Com_delete_multi": 40},
        {"update_rate": 0.12, "delete_rate": 0.04},
    ),
    (
        "5.6",
        {"Innodb_log_waits": 20, "SORT_MERGE_PASSES": 70},
        {"idb_log_waits_per_sec": 0.02, "sort_merge_passes_per_sec": 0.07},
    ),
    ("5.6", {"Uptime": 0, "Com_select": 900}, {"select_rate": 0.0}),
    (
        "5.6",
        {"Created_tmp_disk_tables": 1, "Created_tmp_tables": 3},
        {"tmp_tables_on_disk_perc": 33.0},
    ),
    (
        "5.6",
        {"Innodb_buffer_pool_reads": 25, "Innodb_buffer_pool_read_requests": 10_000},
        {"bufferpool_hit_ratio": 99.75},
    ),
    ("5.6", {"Key_reads": 1, "Key_read_requests": 3}, {"key_cache_hit_ratio": 66.67}),
    (
        "5.6",
        {"Key_reads": 0, "Key_read_requests": 0},
        {"key_cache_hit_ratio": 100.0, "bufferpool_hit_ratio": 100.0},
    ),
]


def build_server_profiles(spark, setting_rows):
    runs_df = create_df(
        spark,
        "collection_runs",
        [
            run(collection_id)
            for collection_id in sorted({row[0] for row in setting_rows})
        ],
    )
    return profile_servers(runs_df, create_df(spark, "server_variables", setting_rows))


def with_counters(spark, servers_df, counters=()):
    status_rows = [
        (collection_id, name, str(value))
        for collection_id, name, value in counters
        if "/" not in name
    ]
    statement_rows = [counter for counter in counters if "/" in counter[1]]
    return with_workload_metrics(
        servers_df,
        create_df(spark, "status_counters", status_rows),
        create_df(spark, "statement_counters", statement_rows),
    )


def test_clean_settings_keeps_latest_non_null_value_and_breaks_ties_by_max(spark):
    setting_rows = [
        (1, "a", "old", at(-1)),
        (1, " A ", "X", START_TIME),
        (1, "a", " y", START_TIME),
        (1, "a", None, at(1)),
        (1, "b", "", START_TIME),
    ]
    assert collect_sorted_rows(
        clean_settings(create_df(spark, "server_variables", setting_rows))
    ) == [(1, "a", "X"), (1, "b", "")]


def test_version_determines_support_and_counter_source(spark):
    setting_rows = [
        row
        for collection_id, (
            (version, innodb_version, show_compatibility),
            _,
        ) in enumerate(PROFILE_CASES)
        for row in make_setting_rows(
            collection_id,
            version=version,
            innodb_version=innodb_version,
            show_compatibility_56=show_compatibility,
        )
    ]
    profiles = collect_sorted_rows(
        build_server_profiles(spark, setting_rows),
        "collection_id",
        "is_mariadb",
        "supported",
        "counter_source",
    )
    assert [profile[1:] for profile in profiles] == [
        expected for _, expected in PROFILE_CASES
    ]


def test_workload_metrics_match_expected_values(spark):
    setting_rows = [
        (collection_id, "innodb_version", version, START_TIME)
        for collection_id, (version, _, _) in enumerate(METRIC_CASES)
    ]
    counters = [
        (collection_id, name, value)
        for collection_id, (_, case_counters, _) in enumerate(METRIC_CASES)
        for name, value in {"Uptime": 1000, **case_counters}.items()
    ]
    rows = (
        with_counters(spark, build_server_profiles(spark, setting_rows), counters)
        .orderBy("collection_id")
        .collect()
    )
    for row, (_, _, expected) in zip(rows, METRIC_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected
