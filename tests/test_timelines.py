from pyspark.sql import functions as F

from slowfleet.operators.concurrency import (
    compute_peak_concurrency,
    find_lock_suspects,
    find_repeated_runs,
)
from tests.support import START_TIME, at, event, create_df, collect_sorted_rows

LOCK_WAIT_FIELDS = {"lock_time_us": 100_000}


def test_back_to_back_statements_do_not_overlap(spark):
    events = [
        event(1),
        event(2, ts=at(1)),
        event(3, ts=at(1.5)),
        event(4, ts=at(9)),
        event(5, ts=at(1.5), query_time_us=0),
    ]
    assert collect_sorted_rows(
        compute_peak_concurrency(create_df(spark, "slow_events", events))
    ) == [(1, 2, at(1.5), 3_500_000)]


def test_lock_suspects_are_deduplicated_and_exclude_waiting_statement(
    spark, any_group_size
):
    events = [
        event(1, "UPDATE a JOIN b SET x = 1", **LOCK_WAIT_FIELDS),
        event(2, "UPDATE a JOIN b SET x = 2"),
        event(3, "DELETE FROM b", ts=at(0.25)),
        event(4, "SELECT * FROM a JOIN b", ts=at(0.5), **LOCK_WAIT_FIELDS),
        event(5, "SELECT * FROM a", ts=at(1), **LOCK_WAIT_FIELDS),
        event(6, "SELECT * FROM a", db="other", **LOCK_WAIT_FIELDS),
    ]
    suspects_df = find_lock_suspects(create_df(spark, "slow_events", events))
    assert collect_sorted_rows(
        suspects_df, "event_id", "suspect_count", "first_suspect_id"
    ) == [
        (1, 1, 2),
        (4, 3, 1),
        (5, 0, None),
        (6, 0, None),
    ]


def test_lock_suspects_on_hot_table_are_counted_without_pairwise_join(spark):
    template_df = create_df(spark, "slow_events", [event(0, **LOCK_WAIT_FIELDS)])
    concurrent_df = template_df.selectExpr(
        "explode(sequence(1L, 60000L)) AS event_id", "* EXCEPT (event_id)"
    )
    concurrent_df = concurrent_df.withColumn(
        "sql_text", F.expr("concat('INSERT INTO tmp_', event_id, ' SELECT * FROM a')")
    )
    counts_df = (
        find_lock_suspects(concurrent_df)
        .groupBy("suspect_count", "first_suspect_id")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(59_999, 1, 59_999), (59_999, 2, 1)]


def test_lock_waits_on_two_hot_tables_match_only_overlapping_writes(spark):
    template_df = create_df(spark, "slow_events", [event(0, **LOCK_WAIT_FIELDS)])
    staggered_df = template_df.selectExpr(
        "explode(sequence(0L, 59999L)) AS event_id", "* EXCEPT (event_id)"
    ).withColumns(
        {
            "ts": F.expr("timestampadd(SECOND, event_id DIV 3, ts)"),
            "sql_text": F.expr(
                "if(event_id % 3 = 0, 'SELECT 1 FROM t1 JOIN t2', "
                "concat('UPDATE tmp_', event_id, ' JOIN t', event_id % 3))"
            ),
        }
    )
    assert collect_sorted_rows(
        find_lock_suspects(staggered_df).groupBy("suspect_count").count()
    ) == [(0, 40_000), (2, 20_000)]


def test_repeated_run_ends_on_fingerprint_change_or_gap_over_five_seconds(spark):
    start_offsets = [0, 6, 12, 18, 24, 30.000001, 31, 32, 33]
    events = [
        event(i, ts=at(offset), thread_id=1) for i, offset in enumerate(start_offsets)
    ]
    events += [
        event(10 + i, "COMMIT" if i == 3 else "SELECT 1", thread_id=2) for i in range(8)
    ]
    runs_df = find_repeated_runs(create_df(spark, "slow_events", events))
    assert collect_sorted_rows(
        runs_df, "first_event_id", "started_at", "query_count"
    ) == [(0, START_TIME, 5)]
