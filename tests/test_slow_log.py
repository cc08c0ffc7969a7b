import gzip
from datetime import datetime

import pytest

from slowfleet.jobs.log_digest import (
    BROKEN_RECORDS,
    LOG_SUMMARY,
    BrokenLogError,
    digest_log_folder,
    restore_log_files,
)
from slowfleet.sinks.store import read_table
from tests.support import (
    START_TIME,
    create_df,
    make_log_record,
    read_published_files,
    collect_sorted_rows,
    write_logs,
)

# Synthetic, deliberately corrupted log: it starts mid-record and contains two malformed records.
SAMPLE_LOG = (
    "use lost;\nSET timestamp=1;\nSELECT 'before the first marker';\n"
    + make_log_record("SELECT 'no database yet';")
    + "# Time: 240310  2:30:00\n"
    + make_log_record("SELECT 'a\nuse fake;\nb';", "0.000001", use="`my-db`")
    + "/bin/mysqld, Version: 8.0.29. started with:\nTcp port: 3306\nTime    Id Command    Argument\n"
    + make_log_record("SELECT 'unreadable';", "?.??", use="second")
    + "# User@Host: cut[cut] @ short\n"
    + make_log_record(" SELECT\n  'last' ; ", "12")
)
TS = datetime(2024, 3, 10, 2, 30)
EXPECTED_RECORDS = [
    (1, 1, TS, None, 1_500_000, 100, 1, 6900, "SELECT 'no database yet';", True, None),
    (1, 2, TS, "my-db", 1, 100, 1, 6900, "SELECT 'a\nuse fake;\nb';", True, None),
    (
        1,
        3,
        TS,
        "second",
        None,
        None,
        None,
        None,
        "SELECT 'unreadable';",
        False,
        "unreadable measures",
    ),
    (1, 4, None, "second", None, None, None, None, None, False, "unreadable measures"),
    (1, 5, TS, "second", 12_000_000, 100, 1, 6900, "SELECT\n  'last' ;", True, None),
]


def create_log_chunks_df(spark, log_text, chunk_size):
    chunks = [
        (1, offset, START_TIME, log_text[offset : offset + chunk_size])
        for offset in range(0, len(log_text), chunk_size)
    ]
    return create_df(spark, "slow_log_chunks", chunks[::-1] + chunks[::4])


def test_restored_files_match_original_log(spark, any_group_size, tmp_path):
    restore_log_files(create_log_chunks_df(spark, SAMPLE_LOG, 100), tmp_path)
    assert (
        "".join(
            path.read_text()
            for path in sorted(tmp_path.glob("collection_id=1/slow/*.log"))
        )
        == SAMPLE_LOG
    )


def test_digest_quarantines_malformed_records_and_reports_logs_without_queries(
    spark, tmp_path
):
    log_dir = write_logs(
        tmp_path / "logs", {1: SAMPLE_LOG, 2: "", 3: "no records here\n"}
    )
    digest_df = digest_log_folder(
        spark, log_dir, tmp_path / "out", tmp_path / "private"
    )

    assert collect_sorted_rows(
        digest_df, "fingerprint", "query_count", "median_time_us", "first_seen"
    ) == [("select ?", 3, 1_500_000, TS)]
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "private", LOG_SUMMARY)
    ) == [
        (1, "ok", 3, 2),
        (2, "no_queries", 0, 0),
        (3, "no_queries", 0, 0),
    ]
    assert read_table(spark, tmp_path / "private", BROKEN_RECORDS).count() == 2
    (published_text,) = read_published_files(tmp_path / "out").values()
    assert (
        "no database yet" not in published_text and "unreadable" not in published_text
    )


def test_rerun_with_empty_log_deletes_digest_for_that_collection_only(spark, tmp_path):
    digest_log_folder(
        spark,
        write_logs(tmp_path / "monday", {1: make_log_record(), 2: make_log_record()}),
        tmp_path / "out",
    )
    digest_df = digest_log_folder(
        spark, write_logs(tmp_path / "tuesday", {1: ""}), tmp_path / "out"
    )
    assert collect_sorted_rows(digest_df, "collection_id") == [(2,)]


def test_strict_mode_fails_before_publishing(spark, tmp_path):
    with pytest.raises(BrokenLogError, match="unreadable measures"):
        digest_log_folder(
            spark,
            write_logs(tmp_path / "logs", {1: SAMPLE_LOG}),
            tmp_path / "out",
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_rejects_quarantine_dir_inside_output_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="must not lie in the published folder"):
        digest_log_folder(
            spark, tmp_path, tmp_path / "out", tmp_path / "out" / "broken"
        )


def test_overflow_and_invalid_utf8_in_one_log_do_not_affect_other_logs(spark, tmp_path):
    log_dir = write_logs(
        tmp_path,
        {1: make_log_record(), 2: make_log_record(seconds="9000000000000") * 2},
    )
    (tmp_path / "collection_id=2" / "latin1.log").write_bytes(
        make_log_record("DO größe;").encode("latin-1")
    )
    digest_df = digest_log_folder(spark, log_dir)
    assert collect_sorted_rows(digest_df, "collection_id", "total_time_us") == [
        (1, 1_500_000),
        (2, None),
        (2, 1_500_000),
    ]
