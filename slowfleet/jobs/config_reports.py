"""Publish each server's configuration reports and cost tables, and read published reports back."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.operators.costs import cost_tables
from slowfleet.operators.reports import all_reports
from slowfleet.plans.inputs import Fleet
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.package_files import render_costs_file, render_report_files
from slowfleet.sinks.publication import Publication
from slowfleet.sources.packages import read_general_reports, read_report_records


def publish_reports(
    fleet: Fleet, output_dir: str | None, only: str | None = None
) -> Publication:
    """Publish all three CSV reports, or the one named by `only`. Remove files of collections no longer supported."""
    reports = all_reports(fleet.servers_with_metrics)
    if only:
        reports = reports.filter(reports["report"] == only)
    publication = Publication(
        fleet.spark, output_dir or new_scratch_path(fleet.spark, "reports")
    )
    publication.publish(render_report_files(reports), fleet.runs, fits=True)
    return publication


def write_report_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three reports for each supported collection, and list the files with their record counts."""
    return publish_reports(Fleet(spark, input_dir), output_dir).record_counts()


def export_config_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three reports for each supported collection, and return the records read back from the files."""
    return read_report_records(publish_reports(Fleet(spark, input_dir), output_dir))


def load_published_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the general reports and read them back as one typed fleet table, as a downstream consumer would."""
    return read_general_reports(
        publish_reports(Fleet(spark, input_dir), None, only="general_info")
    )


def collect_cost_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each supported server's applicable optimizer cost rows, or a placeholder if it has none."""
    fleet = Fleet(spark, input_dir)
    costs = materialize(cost_tables(fleet.table("cost_rows"), fleet.servers))
    Publication(spark, output_dir or new_scratch_path(spark, "costs")).publish(
        render_costs_file(costs), fleet.runs
    )
    return costs
