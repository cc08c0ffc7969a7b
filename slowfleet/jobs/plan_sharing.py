"""Sanitize raw query plans so that they can be shared."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.operators.masking import sanitize_plans
from slowfleet.plans.inputs import Fleet
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.package_files import render_masked_plan_files
from slowfleet.sinks.publication import Publication
from slowfleet.sources.folders import list_collections, read_plan_folders


def sanitize_plan_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the exported plans, masking each quoted value with a code that describes its format."""
    plan_files = Fleet(spark, input_dir).table("plan_files")
    return _publish_masked(plan_files, plan_files, output_dir)


def sanitize_plan_folder(
    spark: SparkSession, plan_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Do the same as `sanitize_plan_files` for the files in `plan_dir/collection_id=<n>/`."""
    return _publish_masked(
        read_plan_folders(spark, plan_dir),
        list_collections(spark, plan_dir),
        output_dir,
    )


def _publish_masked(
    plan_files: DataFrame, collections: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = plan_files.sparkSession
    masked_plans = materialize(sanitize_plans(plan_files))
    publication = Publication(spark, output_dir or new_scratch_path(spark, "plans"))
    publication.publish(render_masked_plan_files(masked_plans), collections, fits=True)
    return masked_plans
