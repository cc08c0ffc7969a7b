"""Analyze statement timing: peak concurrency, suspected blocking writes and repeated queries.

Each analysis is a single sweep-line pass over a timeline. Overlapping statements are never joined
pairwise, so the cost per statement does not grow with the traffic on a table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.functions.statements import is_write
from slowfleet.functions.times import MICROS_PER_SECOND, epoch_micros
from slowfleet.operators.digest import count_and_time_aggs
from slowfleet.operators.events import (
    collections_fit_in_task,
    referenced_tables,
    deduplicate_events,
)
from slowfleet.scaling.groups import groups_fit_in_task
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.running import (
    last_before,
    min_before,
    with_running_aggregates,
    sum_before,
)
from slowfleet.scaling.staging import stage

TIMELINE_KEYS = ["collection_id", "timeline"]
# Clamp the end time to the maximum long value on overflow.
END_US_SQL = f"coalesce(try_add(start_us, query_time_us), {2**63 - 1})"
# Time buckets are 2^scale microseconds wide. Each write uses the smallest scale at which it spans at most two.
BUCKET_SCALE_SQL = "least(greatest(int(ceil(log2(query_time_us) / 4)) * 4, 20), 62)"


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each collection's peak number of concurrent statements, when it was first reached, and its busy time."""
    intervals = deduplicate_events(
        events.filter("query_time_us > 0"), "ts", "query_time_us"
    )
    deltas = (
        intervals.withColumn("start_us", epoch_micros(F.col("ts")))
        .selectExpr(
            "collection_id",
            f"stack(2, start_us, 1, ts, {END_US_SQL}, -1, NULL) AS (at_us, step, ts)",
        )
        .groupBy("collection_id", "at_us")
        .agg(F.expr("sum(step) AS step"), F.expr("max(ts) AS ts"))
    )
    aggs = {
        "running_before": sum_before(F.col("step")),
        "previous_us": last_before(F.col("at_us")),
    }
    running_totals = with_running_aggregates(
        deltas, ["collection_id"], ["at_us"], aggs, fits=collections_fit_in_task(events)
    )
    return running_totals.groupBy("collection_id").agg(
        F.expr("max(running_before + step) AS peak_running"),
        F.expr("max_by(ts, struct(running_before + step, -at_us)) AS peak_at"),
        F.expr("sum(at_us - previous_us) FILTER (WHERE running_before > 0) AS busy_us"),
    )


def find_lock_suspects(events: DataFrame, min_wait_us: int = 100_000) -> DataFrame:
    """For each statement that waited for a lock, count the writes then running on its tables and identify the oldest.

    Each write is added to one timeline per table and one for its exact table set. A waiter probes the
    timeline of its most widely written table, plus those of the sets that contain another of its tables
    but not that one. These timelines are disjoint, so their counts can be summed without double counting.
    """
    statements = stage(
        deduplicate_events(
            events,
            "query_id",
            "lock_time_us",
            "query_time_us",
            epoch_micros(F.col("ts")).alias("start_us"),
            (is_write(F.col("fingerprint")) & (F.col("query_time_us") > 0)).alias(
                "holds_locks"
            ),
            F.sort_array(referenced_tables()).alias("tables"),
        )
    )
    writes = statements.filter("holds_locks AND size(tables) > 0")
    waiters = statements.filter(f"lock_time_us >= {min_wait_us}")
    probes = stage(_build_waiter_probes(waiters, writes))

    timelines_sql = f"array_append(transform(tables, one -> {_table_timeline_sql('one')}), {_table_set_timeline_sql('tables')})"
    probed_writes = lookup_join(
        writes.withColumn("timeline", F.explode(F.expr(timelines_sql))),
        probes.select(*TIMELINE_KEYS).distinct(),
        TIMELINE_KEYS,
        "left_semi",
    )
    return waiters.join(
        _sweep_backwards(probes, probed_writes), "event_id", "left"
    ).selectExpr(
        "event_id",
        "collection_id",
        "query_id",
        "lock_time_us",
        "coalesce(suspects, 0) AS suspect_count",
        "oldest.event_id AS first_suspect_id",
    )


def find_repeated_runs(
    events: DataFrame, max_gap_seconds: int = 5, min_length: int = 5
) -> DataFrame:
    """Return runs of consecutive executions of the same query shape on a single connection."""
    connection_keys = ["collection_id", "thread_id"]
    thread_events = events.filter("thread_id IS NOT NULL")
    deduplicated = deduplicate_events(
        thread_events, "thread_id", "query_id", "ts", "query_time_us"
    )
    max_gap_us = max_gap_seconds * MICROS_PER_SECOND
    continues_run = (
        f"previous.query_id = query_id AND start_us - previous.end_us <= {max_gap_us}"
    )
    run_start_sql = f"if({continues_run}, NULL, struct(event_id, ts))"
    with_run_state = with_running_aggregates(
        deduplicated.withColumn("start_us", epoch_micros(F.col("ts"))),
        connection_keys,
        ["ts", "event_id"],
        {"previous": last_before(F.expr(f"struct(query_id, {END_US_SQL} AS end_us)"))},
        {"open_run": last_before(F.expr(run_start_sql))},
        fits=groups_fit_in_task(thread_events, connection_keys),
    )
    return (
        with_run_state.withColumn("run", F.expr(f"coalesce({run_start_sql}, open_run)"))
        .groupBy(
            F.expr("run.event_id AS first_event_id"),
            *connection_keys,
            "query_id",
            F.expr("run.ts AS started_at"),
        )
        .agg(*count_and_time_aggs())
        .filter(f"query_count >= {min_length}")
    )


def _table_timeline_sql(table_sql: str) -> str:
    return f"struct(array({table_sql}) AS tables, false AS exactly)"


def _table_set_timeline_sql(tables_sql: str) -> str:
    return f"struct({tables_sql} AS tables, true AS exactly)"


def _build_waiter_probes(waiters: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the timelines to probe for each waiter, and whether the waiter is itself a write on them.

    A waiter is joined to a table set only in the time buckets where that set has active writes.
    """
    table_keys = ["collection_id", "shared_table"]
    table_sets = (
        writes.withColumn("scale", F.expr(BUCKET_SCALE_SQL))
        .withColumn(
            "bucket",
            F.expr(f"explode(sequence(start_us >> scale, {END_US_SQL} >> scale))"),
        )
        .groupBy("collection_id", F.col("tables").alias("table_set"), "scale", "bucket")
        .agg(
            F.expr("min(start_us) AS active_from"),
            F.expr(f"max({END_US_SQL}) AS active_to"),
        )
        .withColumn("shared_table", F.explode("table_set"))
    )
    set_counts = table_sets.groupBy(*table_keys).agg(
        F.count("*").alias("sets"), F.collect_set("scale").alias("scales")
    )
    hottest_table = F.max(F.struct("sets", "shared_table")).over(
        Window.partitionBy("event_id")
    )["shared_table"]
    waits = lookup_join(
        waiters.withColumn("shared_table", F.explode("tables")), set_counts, table_keys
    )
    waits = waits.withColumn("widest", hottest_table)

    waiter_cols = ["collection_id", "event_id", "start_us"]
    table_probes = waits.filter("shared_table = widest").selectExpr(
        *waiter_cols,
        f"{_table_timeline_sql('widest')} AS timeline",
        "holds_locks AS sees_itself",
    )
    other_waits = waits.filter("shared_table != widest").withColumn(
        "scale", F.explode("scales")
    )
    table_set_probes = (
        lookup_join(
            other_waits.withColumn("bucket", F.expr("start_us >> scale")),
            table_sets,
            [*table_keys, "scale", "bucket"],
        )
        .filter(
            "NOT array_contains(table_set, widest) AND start_us >= active_from AND start_us < active_to"
        )
        .selectExpr(
            *waiter_cols,
            f"{_table_set_timeline_sql('table_set')} AS timeline",
            "false AS sees_itself",
        )
    )
    return table_probes.unionByName(table_set_probes.distinct())


def _sweep_backwards(probes: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each waiter's number of suspected blocking writes (`suspects`) and the `oldest` of them.

    In reverse time order, a write is added at its end and removed at its start, in both cases after any
    probes at the same timestamp. The oldest write added so far is then the oldest one still running.
    """
    endpoints_sql = f"stack(2, {END_US_SQL}, 1, start_us, -1) AS (at_us, step)"
    deltas = writes.selectExpr(*TIMELINE_KEYS, "event_id", "start_us", endpoints_sql)
    write_key_sql = "struct(start_us, event_id)"
    with_sweep_state = with_running_aggregates(
        probes.selectExpr("*", "start_us AS at_us", "0 AS step").unionByName(
            deltas, allowMissingColumns=True
        ),
        TIMELINE_KEYS,
        [F.desc("at_us"), F.abs("step"), F.desc("event_id")],
        {
            "active": sum_before(F.col("step")),
            "oldest_entered": min_before(
                F.expr(f"if(step = 1, {write_key_sql}, NULL)")
            ),
            "next_started": last_before(
                F.expr(f"if(step = -1, {write_key_sql}, NULL)")
            ),
        },
    )
    # A waiter that is itself the oldest write can only have suspects with the same start time.
    is_suspect = "other.start_us <= start_us AND other.event_id != event_id"
    return (
        with_sweep_state.filter("step <= 0")
        .withColumn("other", F.expr("if(step = 0, oldest_entered, next_started)"))
        .groupBy("event_id")
        .agg(
            F.expr("sum(active - int(sees_itself)) AS suspects"),
            F.expr(f"min(other) FILTER (WHERE {is_suspect}) AS oldest"),
        )
    )
