from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from slowfleet.scaling.groups import MAX_GROUP_ROWS_CONF
from slowfleet.sinks import store as store_module
from slowfleet.sinks import text_files
from slowfleet.sinks.store import TableChange, Store, Table
from slowfleet.sinks.text_files import to_file_records, sanitize_file_name
from slowfleet.sources.exports import FORMAT_OPTIONS, Exports
from slowfleet.sources.folders import BLOCK_BYTES, read_files
from tests.support import at, create_df, read_published_files, collect_sorted_rows

KEY_VALUE_SCHEMA = "collection_id bigint, value int"
CURRENT_TABLE = Table("current", KEY_VALUE_SCHEMA, replaced_by=("collection_id",))
LOG_TABLE = Table("log", KEY_VALUE_SCHEMA)


def create_collections_df(spark, *collection_ids):
    return create_df(
        spark,
        "collection_id bigint",
        [(collection_id,) for collection_id in collection_ids],
    )


def publish(publisher, files, collection_ids, in_parts=False):
    files_df = create_df(
        publisher.spark, "collection_id bigint, name string, text string", files
    )
    text_col = F.when(F.col("text") == "fail", F.raise_error("stopped")).otherwise(
        F.col("text")
    )
    publisher.publish(
        to_file_records(files_df, F.col("name"), text_col, in_parts=in_parts),
        create_collections_df(files_df.sparkSession, *collection_ids),
    )


def get_input_dirs(df) -> set[Path]:
    return {Path(path).parent for path in df.inputFiles()}


def test_commit_supports_replace_by_key_delete_and_append(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.read(CURRENT_TABLE).collect() == []
    initial_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, 1), (1, 2), (2, 3), (3, 4), (-5000, 5)]
    )
    update_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, 6), (-5000, 7)])
    store.commit(
        TableChange(CURRENT_TABLE, initial_df), TableChange(LOG_TABLE, initial_df)
    )
    store.commit(
        TableChange(
            CURRENT_TABLE, update_df, cleared=create_collections_df(spark, 1, 2)
        ),
        TableChange(LOG_TABLE, update_df),
    )
    assert collect_sorted_rows(store.read(CURRENT_TABLE)) == [
        (-5000, 7),
        (1, 6),
        (3, 4),
    ]
    assert collect_sorted_rows(
        store.read(LOG_TABLE, within=create_collections_df(spark, 1))
    ) == [(1, 1), (1, 2), (1, 6)]


def test_commit_is_atomic_on_failure(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(
        TableChange(CURRENT_TABLE, create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    )
    update_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, 2)])
    with pytest.raises(PySparkException, match="stopped"):
        store.commit(
            TableChange(CURRENT_TABLE, update_df),
            TableChange(
                LOG_TABLE, update_df.withColumn("value", F.raise_error("stopped"))
            ),
            batch_id=0,
        )
    assert collect_sorted_rows(store.read(CURRENT_TABLE)) == [(1, 1)]
    assert not store.has_committed(0) and store.unused_folders()


def test_batches_read_and_compact_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = Store(spark, tmp_path)
    for batch_id, keys in enumerate([(1, 2, 3, 9000), (1,), (2,), (1,), (2,), (2,)]):
        batch_df = create_df(spark, KEY_VALUE_SCHEMA, [(key, batch_id) for key in keys])
        delete_keys_df = create_collections_df(spark, 3) if batch_id == 4 else None
        store.commit(
            TableChange(CURRENT_TABLE, batch_df, delete_keys_df),
            TableChange(LOG_TABLE, batch_df),
            batch_id=batch_id,
        )

    reopened = Store(spark, tmp_path)
    assert collect_sorted_rows(reopened.read(CURRENT_TABLE)) == [
        (1, 3),
        (2, 5),
        (9000, 0),
    ]
    assert (
        reopened.read(LOG_TABLE).count() == 9
        and reopened.has_committed(5)
        and not reopened.has_committed(6)
    )
    assert [
        input_dir.name
        for input_dir in get_input_dirs(
            reopened.read(LOG_TABLE, within=create_collections_df(spark, 1))
        )
    ] == ["part=0"] * 2
    assert len(list(tmp_path.glob("log/*/part=8"))) == 1


def test_file_listing_task_count_does_not_grow_with_partition_count(spark, tmp_path):
    store = Store(spark, tmp_path)
    sc = spark.sparkContext
    store.commit(
        TableChange(
            CURRENT_TABLE,
            create_df(
                spark, KEY_VALUE_SCHEMA, [(key * 1024, key) for key in range(40)]
            ),
        )
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    current_df = store.read(CURRENT_TABLE)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert current_df.count() == 40
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [
        sc.defaultParallelism
    ]


@pytest.mark.parametrize(
    "object_stores", [(), ("local",)], ids=["by renaming", "in place"]
)
def test_write_task_is_idempotent_on_retry(spark, tmp_path, monkeypatch, object_stores):
    monkeypatch.setattr(text_files, "OBJECT_STORES", object_stores)
    lines_df = create_df(
        spark, "collection_id bigint, line string", [(1, "größe\n"), (1, "a\n")]
    )
    written_files_df = text_files.write_new_folders(
        to_file_records(lines_df, "list.txt", F.col("line")), str(tmp_path)
    )
    for _ in range(2):
        assert collect_sorted_rows(written_files_df, "path", "record_count") == [
            ("collection_id=1/list/part-00000000.txt", 2)
        ]
        assert read_published_files(tmp_path / "collection_id=1") == {
            "list/part-00000000.txt": "a\ngröße\n"
        }


def test_block_reads_preserve_long_and_unterminated_lines(spark, tmp_path):
    lines = ["ab\n", "é" * 2 * BLOCK_BYTES + "\n", "end"]
    (tmp_path / "list").write_bytes("".join(lines).encode())
    blocks_df = read_files(
        create_df(spark, "path string", [("list",)]), tmp_path, in_blocks=True
    )
    assert [row.content for row in blocks_df.collect()] == lines


def test_sanitize_file_name_changes_only_invalid_names():
    unsafe_names = [
        "../../A.txt",
        "/A.txt",
        "..",
        "A\0.txt",
        "A" * 300 + ".txt",
        "é" * 301 + ".txt",
    ]
    safe_names = [
        "%2FA.txt",
        "_A.txt",
        ".A.txt",
        "a:b\\.txt",
        "slow,late größe.txt",
        "A" * 251 + ".txt",
    ]
    sanitized_names = [sanitize_file_name(name) for name in unsafe_names + safe_names]
    assert (
        len(set(sanitized_names)) == len(sanitized_names)
        and sanitized_names[len(unsafe_names) :] == safe_names
    )
    assert all(
        "/" not in name
        and name != ".."
        and name.isprintable()
        and len(name.encode()) <= 255
        for name in sanitized_names
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_exports_are_read_in_every_format(spark, tmp_path, file_format):
    setting_rows = [
        (1, "a", 'x, "y"\nz', at(0.25)),
        (1, "b", "", at(0)),
        (1, "c", None, at(0)),
    ]
    variables_df = create_df(spark, "server_variables", setting_rows)
    variables_df.write.save(
        f"{tmp_path}/server_variables.{file_format}",
        file_format,
        **FORMAT_OPTIONS[file_format] | {"mode": None},
    )
    assert (
        collect_sorted_rows(Exports(spark, tmp_path).table("server_variables"))
        == setting_rows
    )
    with pytest.raises(FileNotFoundError, match="slow_events"):
        Exports(spark, tmp_path).table("slow_events")
