"""Mask plan files as they arrive.

A late file can reveal a literal that appears unquoted in earlier files. Those files are then remasked
from their raw text and overwritten, so no partially masked copy remains in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slowfleet.filesystem import mark_as_shared, default_private_dir, require_private
from slowfleet.operators.masking import (
    FILE_KEYS,
    build_dictionary,
    mask_plans,
    split_into_numbered_lines,
    filter_readable_plans,
)
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.package_files import render_masked_plan_files
from slowfleet.sinks.store import TableChange, Store, Table, read_table
from slowfleet.sinks.text_files import write_text_files
from slowfleet.sources.exports import Exports
from slowfleet.sources.folders import read_files
from slowfleet.streaming.runner import arriving, start_store_sink

RAW_PLANS = Table(
    "raw_plans", "collection_id bigint, file_name string, plan_text string"
)
LITERALS = Table("literals", "collection_id bigint, literal string, code string")
PUBLISHED_PLANS = Table(
    "published_plans",
    "collection_id bigint, file_name string, path string, checksum string",
    replaced_by=tuple(FILE_KEYS),
)


def start_plan_masking(
    plan_files: DataFrame,
    output_dir: str,
    private_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes masked plans to `output_dir`, and raw plans and their literals to `private_dir`."""
    spark = plan_files.sparkSession
    require_private(spark, private_dir, output_dir)
    mark_as_shared(spark, output_dir)
    store = Store(spark, private_dir)

    def compute_changes(batch: DataFrame) -> list[TableChange]:
        existing_plans = store.read(RAW_PLANS, within=batch.select("collection_id"))
        new_plans = materialize(
            filter_readable_plans(batch)
            .distinct()
            .join(existing_plans, FILE_KEYS, "left_anti")
        )
        existing_literals = store.read(
            LITERALS, within=new_plans.select("collection_id")
        )
        batch_literals = build_dictionary(split_into_numbered_lines(new_plans))
        new_literals = materialize(
            batch_literals.join(
                existing_literals, ["collection_id", "literal"], "left_anti"
            )
        )

        collections_to_remask = new_literals.select("collection_id")
        plans = new_plans.unionByName(
            store.read(RAW_PLANS, within=collections_to_remask)
        )
        masked_plans = mask_plans(plans, new_literals.unionByName(existing_literals))
        masked_plans = masked_plans.selectExpr(
            "*", "sha2(masked_text, 256) AS checksum"
        )
        published_plans = store.read(PUBLISHED_PLANS, within=collections_to_remask)
        changed_plans = materialize(
            masked_plans.join(published_plans, [*FILE_KEYS, "checksum"], "left_anti")
        )
        written_files = write_text_files(
            render_masked_plan_files(changed_plans),
            output_dir,
            fits=True,
            work_dir=f"{private_dir}/staging",
        )
        written_plans = written_files.join(changed_plans, FILE_KEYS)
        return [
            TableChange(PUBLISHED_PLANS, written_plans),
            TableChange(RAW_PLANS, new_plans),
            TableChange(LITERALS, new_literals),
        ]

    return start_store_sink(plan_files, store, compute_changes, interval)


def read_masked_plans(
    spark: SparkSession, output_dir: str, private_dir: str
) -> DataFrame:
    """Read (collection_id, file_name, masked_text) from the published files, including empty ones."""
    files = read_table(spark, private_dir, PUBLISHED_PLANS).drop("checksum")
    return read_files(files, output_dir).selectExpr(
        *FILE_KEYS, "content AS masked_text"
    )


def stream_plan_masking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    private_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Mask the exported plans as a stream and return the published files. A collection may span micro-batches."""
    output_dir = output_dir or new_scratch_path(spark, "masked-plans")
    private_dir = private_dir or default_private_dir(output_dir)
    require_private(spark, private_dir, output_dir)
    with arriving(
        Exports(spark, input_dir), "plan_files", private_dir, interval
    ) as plan_files:
        start_plan_masking(
            plan_files, output_dir, private_dir, interval
        ).awaitTermination()
    return read_masked_plans(spark, output_dir, private_dir)
