"""Queries on server configuration."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.operators import costs, history, peers, reports, settings
from slowfleet.plans.inputs import Fleet


def scan_variables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest value per collection and setting, normalizing names and dropping failed reads."""
    return Fleet(spark, input_dir).settings


def server_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each collection's version, flavour, support status and statement counter source."""
    return Fleet(spark, input_dir).servers.select(*settings.PROFILE_COLUMNS)


def supported_servers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the collections that pass the version check, with their server. Reports are built only for these."""
    supported = Fleet(spark, input_dir).servers.filter("supported")
    return supported.select(
        "collection_id", "server_name", "version", "major_version", "is_mariadb"
    )


def missing_variables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the expected settings missing from each collection, as errors or warnings."""
    return settings.find_missing_settings(Fleet(spark, input_dir).servers)


def general_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each supported collection's 22-row report of versions, workload metrics and memory settings."""
    return reports.general_report(Fleet(spark, input_dir).servers_with_metrics)


def stats_config(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each supported collection's report of table statistics settings."""
    return reports.statistics_report(Fleet(spark, input_dir).servers)


def optimizer_switch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each supported collection's one-row report of optimizer flags."""
    return reports.optimizer_report(Fleet(spark, input_dir).servers)


def slow_log_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each server's slow log configuration, which determines what its digest can miss."""
    return settings.audit_slow_log(Fleet(spark, input_dir).servers)


def stats_sampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each supported server's statistics sampling mode and number of sampled pages."""
    return settings.get_statistics_sampling(Fleet(spark, input_dir).servers)


def cost_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the optimizer cost rows that apply to each supported server's flavour and version."""
    fleet = Fleet(spark, input_dir)
    return costs.cost_tables(fleet.table("cost_rows"), fleet.servers)


def cost_overrides(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return manually overridden optimizer cost constants and their deviation from the defaults."""
    return costs.overridden_costs(cost_model(spark, input_dir))


def setting_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the validity periods of each server's setting values, to track configuration drift."""
    fleet = Fleet(spark, input_dir)
    return history.setting_periods(fleet.settings, fleet.runs)


def setting_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the servers whose current settings differ from those of most servers of the same flavour."""
    fleet = Fleet(spark, input_dir)
    return peers.find_setting_outliers(fleet.settings, fleet.runs, fleet.servers)


def optimizer_flag_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how often each optimizer flag is on and off, per server version."""
    return peers.count_flag_usage(Fleet(spark, input_dir).servers)
