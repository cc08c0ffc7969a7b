"""Queries on server counters. Metrics cover the time since server start, for supported collections."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.models.workload_kinds import cluster_workloads
from slowfleet.operators import counters, history, peers, workload
from slowfleet.plans.inputs import Fleet


def scan_counters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return status and statement counters as one numeric table in long format."""
    return Fleet(spark, input_dir).counters


def statement_rates(
    spark: SparkSession, input_dir: str, missing_qcache_as_zero: bool = False
) -> DataFrame:
    """Return selects, inserts, updates and deletes per second, and the query cache hit ratio.

    MySQL 8.0 has no query cache counter, so its select rate is 0 unless `missing_qcache_as_zero` is set.
    """
    fleet = Fleet(spark, input_dir)
    status_counters = fleet.table("status_counters")
    statement_counters = fleet.table("statement_counters")
    metrics = counters.with_workload_metrics(
        fleet.servers, status_counters, statement_counters, missing_qcache_as_zero
    )
    return metrics.select("collection_id", *counters.STATEMENT_METRICS)


def engine_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cache hit ratios, log waits, sort merge passes and the percentage of temporary tables on disk."""
    return _select_metrics(spark, input_dir, *counters.ENGINE_METRICS)


def bufferpool_hit_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the percentage of InnoDB page requests served from memory."""
    return _select_metrics(spark, input_dir, "bufferpool_hit_ratio")


def key_cache_hit_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the percentage of MyISAM index block requests served from memory."""
    return _select_metrics(spark, input_dir, "key_cache_hit_ratio")


def idb_log_waits_per_sec(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of waits per second for space in the InnoDB log buffer."""
    return _select_metrics(spark, input_dir, "idb_log_waits_per_sec")


def sort_merge_passes_per_sec(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the merge passes per second for sorts that exceeded the sort buffer and spilled to disk."""
    return _select_metrics(spark, input_dir, "sort_merge_passes_per_sec")


def tmp_tables_on_disk_perc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the integer percentage of temporary tables created on disk."""
    return _select_metrics(spark, input_dir, "tmp_tables_on_disk_perc")


def select_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return SELECTs per second, including query cache hits."""
    return _select_metrics(spark, input_dir, "select_rate")


def insert_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return INSERTs per second, including INSERT ... SELECT."""
    return _select_metrics(spark, input_dir, "insert_rate")


def delete_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return DELETEs per second, including multi-table deletes."""
    return _select_metrics(spark, input_dir, "delete_rate")


def update_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return UPDATEs per second, including multi-table updates."""
    return _select_metrics(spark, input_dir, "update_rate")


def qchit_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the integer percentage of SELECTs served from the query cache."""
    return _select_metrics(spark, input_dir, "qchit_ratio")


def counter_interval_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each counter's rate between a server's consecutive collections, accounting for restarts."""
    fleet = Fleet(spark, input_dir)
    return history.interval_rates(fleet.counters, fleet.runs)


def metric_peer_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each collection's metrics against collections of the same major version."""
    return peers.rank_metrics(Fleet(spark, input_dir).servers_with_metrics)


def sort_and_temp_pressure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each server's sort and temporary table limits, disk spill metrics and time in slow queries that sort."""
    fleet = Fleet(spark, input_dir)
    return workload.compute_sort_pressure(fleet.events, fleet.servers_with_metrics)


def workload_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group workloads into four clusters using the ten metrics, so that similar servers can be tuned alike."""
    return cluster_workloads(Fleet(spark, input_dir).servers_with_metrics)


def _select_metrics(
    spark: SparkSession, input_dir: str, *metric_names: str
) -> DataFrame:
    return Fleet(spark, input_dir).servers_with_metrics.select(
        "collection_id", *metric_names
    )
