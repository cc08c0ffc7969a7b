"""Compare servers with their peers. Peer groups are few and very large, so values are pre-aggregated before ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.operators.counters import METRICS
from slowfleet.operators.history import newest_runs
from slowfleet.scaling.groups import groups_fit_in_task
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.running import with_running_aggregates, sum_before
from slowfleet.scaling.staging import materialize


def find_setting_outliers(
    settings: DataFrame, runs: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return the current settings that differ from the majority value among supported servers of the same flavour."""
    flavours = servers.filter("supported").select("collection_id", "is_mariadb")
    current_runs = (
        newest_runs(runs).drop("collected_at").join(flavours, "collection_id")
    )
    current_settings = materialize(
        lookup_join(settings, current_runs, ["collection_id"])
    )
    peer_keys = ["is_mariadb", "name"]
    majority_values = (
        current_settings.groupBy(*peer_keys, "value")
        .agg(F.count("*").alias("holders"))
        .groupBy(*peer_keys)
        .agg(
            F.expr("max_by(value, holders) AS usual_value"),
            F.expr("max(holders) AS usual_count"),
            F.expr("sum(holders) AS peer_count"),
        )
        .filter("2 * usual_count > peer_count")
    )
    return (
        lookup_join(current_settings, majority_values, peer_keys)
        .filter("value != usual_value")
        .select(
            "server_name",
            "name",
            "is_mariadb",
            "value",
            "usual_value",
            "usual_count",
            "peer_count",
        )
    )


def count_flag_usage(servers: DataFrame) -> DataFrame:
    """Count the supported collections with each optimizer flag on and off, per version."""
    flag_entries = F.posexplode(F.split(F.lower("optimizer_switch"), ",")).alias(
        "index", "item"
    )
    version_keys = ["major_version", "is_mariadb"]
    return (
        servers.filter("supported")
        .select("collection_id", *version_keys, flag_entries)
        .selectExpr(
            "*",
            "trim(substring_index(item, '=', 1)) AS flag",
            "trim(get(split(item, '=', 2), 1)) AS state",
        )
        .filter("flag != '' AND state IN ('on', 'off')")
        .groupBy("collection_id", *version_keys, "flag")
        .agg(F.expr("max_by(state = 'on', index) AS is_on"))
        .groupBy(*version_keys, "flag")
        .agg(
            F.expr("count_if(is_on) AS on_count"),
            F.expr("count_if(NOT is_on) AS off_count"),
        )
    )


def rank_metrics(servers_with_metrics: DataFrame) -> DataFrame:
    """Rank each collection's metrics against all collections with the same major version."""
    peer_keys = ["major_version", "metric"]
    metric_values = materialize(
        servers_with_metrics.unpivot(
            ["collection_id", "major_version"], list(METRICS), "metric", "value"
        )
    )
    value_counts = metric_values.groupBy(*peer_keys, "value").agg(
        F.count("*").alias("holders")
    )
    peer_counts = metric_values.groupBy(*peer_keys).agg(
        F.count("*").alias("peer_count")
    )
    ranked = with_running_aggregates(
        value_counts,
        peer_keys,
        ["value"],
        {"below": sum_before(F.col("holders"))},
        fits=groups_fit_in_task(metric_values, peer_keys),
    )
    ranked = materialize(lookup_join(ranked, peer_counts, peer_keys))
    medians = (
        ranked.filter("2 * below < peer_count")
        .groupBy(*peer_keys)
        .agg(F.max("value").alias("peer_median"))
    )
    return lookup_join(
        metric_values, lookup_join(ranked, medians, peer_keys), [*peer_keys, "value"]
    ).selectExpr(
        "collection_id",
        "metric",
        "major_version",
        "value",
        "peer_count",
        "peer_median",
        "below / peer_count AS share_below",
    )
