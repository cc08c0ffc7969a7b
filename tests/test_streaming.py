"""The job is restarted after each delivery, so every test also exercises checkpoint recovery."""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from slowfleet.session import session_settings
from slowfleet.sinks.store import Store, read_table
from slowfleet.sources.deliveries import read_inbox
from slowfleet.sources.exports import Exports
from slowfleet.streaming.bursts import read_bursts, start_burst_detection
from slowfleet.streaming.ingest import read_routed_events, start_ingest
from slowfleet.streaming.log_tail import LOG_TOTALS, start_log_tail
from slowfleet.streaming.plan_masking import read_masked_plans, start_plan_masking
from slowfleet.streaming.registers import (
    ANNOUNCEMENTS,
    CURRENT_SETTINGS,
    FIRST_SEEN_SHAPES_SPEC,
    LATEST_SETTINGS_SPEC,
    SHAPE_REGISTER,
    Register,
    stream_current_settings,
    stream_new_shapes,
)
from slowfleet.streaming.runner import MAX_BATCH_BYTES_CONF, arriving
from slowfleet.streaming.totals import (
    LOAD_WINDOWS,
    RUNNING_DIGEST,
    start_load_windows,
    start_running_digest,
    stream_running_digest,
)
from tests.support import (
    START_TIME,
    create_arrow_table,
    at,
    event,
    create_df,
    make_log_record,
    collect_sorted_rows,
    run,
)


def add_file(input_dir, table, rows):
    """Add a file to an export directory atomically, so a running job never reads a partial file."""
    export_dir = input_dir / f"{table}.parquet"
    export_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), export_dir / "_unfinished")
    (export_dir / "_unfinished").rename(export_dir / f"{uuid.uuid4().hex}.parquet")


def count_committed_batches(tmp_path):
    return len(list(tmp_path.glob("store/_checkpoint/commits/[0-9]*")))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to the inbox and returns a streaming DataFrame over it."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver_rows(table, rows):
        if rows:
            pq.write_table(
                create_arrow_table(table, rows), inbox / f"{uuid.uuid4().hex}.parquet"
            )
        return read_inbox(spark, table, inbox)

    return deliver_rows


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_ingest_routes_each_event_once_and_omits_raw_sql(
    spark, deliver, store, tmp_path
):
    valid_event = event(1, "SELECT 'private'")
    invalid_event = event(2, ts=None)
    for rows in (
        [valid_event, invalid_event, valid_event],
        [event(3, ts=at(-86_400)), invalid_event, valid_event],
    ):
        for query in start_ingest(
            deliver("slow_events", rows), tmp_path / "out", store
        ):
            query.awaitTermination()
    routed_df = read_routed_events(spark, tmp_path / "out", store)
    assert collect_sorted_rows(routed_df, "event_id", "route", "late") == [
        (1, "accepted", False),
        (2, "quarantined", False),
        (3, "accepted", True),
    ]
    assert sorted(path.name for path in tmp_path.glob("out/event_day=*")) == [
        "event_day=2024-03-09",
        "event_day=2024-03-10",
    ]
    assert "private" not in str(spark.read.parquet(f"{tmp_path}/out").collect())
    assert collect_sorted_rows(spark.read.parquet(f"{store}/quarantine"), "reason") == [
        ("no start time",)
    ]


def test_running_digest_recovers_from_crashes_around_commit(
    spark, deliver, store, stop_before_commit, monkeypatch
):
    start_running_digest(deliver("slow_events", [event(5)]), store).awaitTermination()
    with stop_before_commit():
        start_running_digest(
            deliver("slow_events", [event(5), event(4)]), store
        ).awaitTermination()

    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped after the commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the commit"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        start_running_digest(deliver("slow_events", []), store).awaitTermination()

    start_running_digest(
        deliver("slow_events", [event(4), event(6, query_time_us=1)]), store
    ).awaitTermination()
    digest_df = read_table(spark, store, RUNNING_DIGEST)
    assert collect_sorted_rows(
        digest_df, "query_count", "total_time_us", "sample_event_id"
    ) == [(3, 2_000_001, 4)]


def test_late_event_updates_its_event_time_windows(spark, deliver, store):
    for rows in ([event(1, ts=at(60)), event(2, ts=at(86_400))], [event(3, ts=at(59))]):
        start_load_windows(deliver("slow_events", rows), store).awaitTermination()
    windows = collect_sorted_rows(
        read_table(spark, store, LOAD_WINDOWS), "window_start", "query_count"
    )
    assert (
        windows[:3] == [(at(-540), 1), (at(-240), 2), (at(60), 1)] and len(windows) == 5
    )


def test_earlier_event_updates_first_seen_shape_without_duplicate_announcement(
    spark, deliver, store
):
    runs_df = create_df(spark, "collection_runs", [run(1), run(2)])
    for rows in (
        [event(1), event(9, "COMMIT", collection_id=99)],
        [event(2, ts=at(-5), collection_id=2)],
        [event(3)],
    ):
        Register(spark, FIRST_SEEN_SHAPES_SPEC, lambda: runs_df, store).start(
            deliver("slow_events", rows)
        ).awaitTermination()
    assert collect_sorted_rows(
        read_table(spark, store, SHAPE_REGISTER), "first_event_id", "collection_id"
    ) == [(2, 2)]
    assert collect_sorted_rows(
        read_table(spark, store, ANNOUNCEMENTS), "server_name", "fingerprint"
    ) == [("db-1", "select ?")]


def test_stale_setting_does_not_overwrite_newer_value(spark, deliver, store):
    runs_df = create_df(spark, "collection_runs", [run(1), run(2)])
    for rows in (
        [(2, "A", "new", at(9))],
        [
            (1, "a", "old", START_TIME),
            (1, "b", "kept", START_TIME),
            (2, "b", None, at(9)),
        ],
    ):
        Register(spark, LATEST_SETTINGS_SPEC, lambda: runs_df, store).start(
            deliver("server_variables", rows)
        ).awaitTermination()
    assert collect_sorted_rows(
        read_table(spark, store, CURRENT_SETTINGS), "name", "value"
    ) == [("a", "new"), ("b", "kept")]


def test_rows_arriving_before_their_collection_run_are_upserted_after_restart(
    spark, store, tmp_path
):
    add_file(tmp_path, "collection_runs", [run(1, "a")])
    for rows in (
        [
            (1, "x", "1", START_TIME),
            (2, "x", "new", at(9)),
            (2, "y", "kept", START_TIME),
        ],
        [(2, "x", "old", START_TIME)],
    ):
        add_file(tmp_path, "server_variables", rows)
    assert collect_sorted_rows(
        stream_current_settings(spark, tmp_path, store), "server_name"
    ) == [("a",)]
    add_file(tmp_path, "collection_runs", [run(2, "b")])
    settings = collect_sorted_rows(stream_current_settings(spark, tmp_path, store))
    assert settings == [
        ("a", "x", "1", 1, START_TIME),
        ("b", "x", "new", 2, at(9)),
        ("b", "y", "kept", 2, START_TIME),
    ]


def test_running_register_picks_up_late_collection_run(spark, store, tmp_path):
    def wait_for_announcements(*servers):
        deadline = time.monotonic() + 180
        while collect_sorted_rows(
            read_table(spark, store, ANNOUNCEMENTS), "server_name"
        ) != [(name,) for name in servers]:
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.5)

    add_file(tmp_path, "collection_runs", [run(1, "a")])
    add_file(tmp_path, "slow_events", [event(1), event(2, collection_id=2)])
    with ThreadPoolExecutor() as pool:
        job = pool.submit(stream_new_shapes, spark, tmp_path, store, "1 second")
        try:
            wait_for_announcements("a")
            add_file(tmp_path, "collection_runs", [run(2, "b")])
            wait_for_announcements("a", "b")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job.result(), "server_name", "first_event_id") == [
        ("a", 1),
        ("b", 2),
    ]


def test_late_event_merges_two_bursts(spark, deliver, store):
    burst_events = [
        event(second, ts=at(second)) for second in (*range(10), *range(129, 139))
    ]
    start_burst_detection(
        deliver("slow_events", burst_events), store
    ).awaitTermination()
    assert collect_sorted_rows(
        read_bursts(spark, store), "burst_start", "query_count"
    ) == [(START_TIME, 10), (at(129), 10)]
    start_burst_detection(
        deliver("slow_events", [event(69, "COMMIT", ts=at(69)), burst_events[0]]), store
    ).awaitTermination()
    assert collect_sorted_rows(read_bursts(spark, store)) == [
        (1, START_TIME, at(138), 21, 2, 21_000_000)
    ]


def test_late_event_extends_multi_day_burst(spark, deliver, store):
    minutes = 3 * 24 * 60
    for rows in (
        [event(minute, ts=at(60 * minute)) for minute in range(minutes)],
        [event(minutes, ts=at(60 * minutes))],
    ):
        start_burst_detection(deliver("slow_events", rows), store).awaitTermination()
    assert collect_sorted_rows(
        read_bursts(spark, store), "burst_start", "query_count"
    ) == [(START_TIME, minutes + 1)]


@pytest.mark.parametrize("piece_bytes", [100, 10_000])
def test_late_chunk_corrects_split_record_and_db_of_later_records(
    spark, deliver, store, monkeypatch, piece_bytes
):
    monkeypatch.setattr("slowfleet.streaming.log_tail.PIECE_BYTES", piece_bytes)
    split_record = make_log_record("SELECT 1 FROM torn;", "3", use="second")
    texts = [
        make_log_record(use="first") + split_record[:70],
        split_record[70:-8],
        split_record[-8:] + make_log_record() * 3,
    ]
    chunks = [
        (1, chunk_index, START_TIME, text) for chunk_index, text in enumerate(texts)
    ]
    start_log_tail(
        deliver("slow_log_chunks", [chunks[2], chunks[0]]), store
    ).awaitTermination()
    assert collect_sorted_rows(
        read_table(spark, store, LOG_TOTALS), "db", "query_count"
    ) == [("first", 4)]
    start_log_tail(deliver("slow_log_chunks", chunks[:2]), store).awaitTermination()
    totals_df = read_table(spark, store, LOG_TOTALS)
    assert collect_sorted_rows(totals_df, "db", "query_count") == [
        ("first", 1),
        ("second", 1),
        ("second", 3),
    ]


def test_late_plan_triggers_remasking_of_earlier_files(
    spark, deliver, store, tmp_path, stop_before_commit
):
    output_dir = tmp_path / "out"
    early_plans = [
        (1, "A.txt", "n = '7' or bob"),
        (1, "E.txt", ""),
        (2, "A.txt", "pha"),
    ]
    start_plan_masking(
        deliver("plan_files", early_plans), output_dir, store
    ).awaitTermination()
    late_plans = [(1, "B.txt", "'bob' 'float' 'pha'"), early_plans[0]]
    with stop_before_commit():
        start_plan_masking(
            deliver("plan_files", late_plans), output_dir, store
        ).awaitTermination()
    start_plan_masking(deliver("plan_files", []), output_dir, store).awaitTermination()
    assert collect_sorted_rows(read_masked_plans(spark, output_dir, store)) == [
        (1, "A.txt", "n = 'intfloat' or alpha"),
        (1, "B.txt", "'alpha' 'alpha' 'alpha'"),
        (1, "E.txt", ""),
        (2, "A.txt", "pha"),
    ]
    assert not [
        path
        for path in output_dir.rglob("*")
        if path.is_file() and b"bob" in path.read_bytes()
    ]


def test_restarted_job_reads_new_files_and_respects_max_batch_bytes(
    spark, store, tmp_path
):
    for previous_count, count in ((0, 1), (1, 2), (2, 5)):
        for event_id in range(previous_count, count):
            add_file(tmp_path, "slow_events", [event(event_id)])
        with session_settings(spark, {MAX_BATCH_BYTES_CONF: 1}):
            assert collect_sorted_rows(
                stream_running_digest(spark, tmp_path, store), "query_count"
            ) == [(count,)]
        assert count_committed_batches(tmp_path) == count


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partitioned_directory_is_streamed_without_copying(
    spark, store, tmp_path, file_format
):
    events_df = create_df(spark, "slow_events", [event(1), event(2, collection_id=2)])
    events_df.write.save(
        f"{tmp_path}/slow_events.{file_format}",
        file_format,
        partitionBy="collection_id",
    )
    for _ in range(2):
        assert collect_sorted_rows(
            stream_running_digest(spark, tmp_path, store),
            "collection_id",
            "query_count",
        ) == [(1, 1), (2, 1)]
        assert count_committed_batches(tmp_path) == 2
    assert not list(tmp_path.glob("store-private/**/*.parquet"))


def test_single_file_export_is_processed_once_per_version(spark, store, tmp_path):
    for count in (2, 3):
        pq.write_table(
            create_arrow_table(
                "slow_events", [event(event_id) for event_id in range(count)]
            ),
            tmp_path / "slow_events.parquet",
        )
        assert collect_sorted_rows(
            stream_running_digest(spark, tmp_path, store), "query_count"
        ) == [(count,)]
    batch_count = count_committed_batches(tmp_path)
    stream_running_digest(spark, tmp_path, store)
    assert count_committed_batches(tmp_path) == batch_count

    (other_input_dir := tmp_path / "other").mkdir()
    add_file(other_input_dir, "slow_events", [event(9)])
    with pytest.raises(ValueError, match="has been following"):
        stream_running_digest(spark, other_input_dir, store)


def test_long_running_job_streams_export_directly_regardless_of_file_count(
    spark, store, tmp_path
):
    export_dir = tmp_path / "slow_events.parquet"
    export_dir.mkdir()
    with arriving(
        Exports(spark, tmp_path), "slow_events", store, "1 second"
    ) as events_df:
        pq.write_table(
            create_arrow_table("slow_events", [event(1)]), export_dir / "later.parquet"
        )
        start_running_digest(events_df, store).awaitTermination()
    assert read_table(spark, store, RUNNING_DIGEST).count() == 1
