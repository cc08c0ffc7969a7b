"""Resolve the base table columns that each query shape filters, joins, groups and sorts on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.functions.definitions import declared_columns, is_table, is_view
from slowfleet.functions.statements import mask_literals
from slowfleet.operators.column_mentions import column_mentions
from slowfleet.operators.events import (
    SHAPE_KEYS,
    TABLE_KEYS,
    referenced_tables,
    get_valid_events,
)
from slowfleet.scaling.graphs import compute_shortest_path_lengths
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import (
    materialize,
    repartition_if_small,
    stage,
    estimate_text_partitions,
)

TEXT_ID_EXPR = "unhex(md5(text)) AS text_id"
VARIANT_KEY = [*SHAPE_KEYS, "variant"]
USE = ["db", "table_name", "column_name", "usage", "comparison"]
# Target bytes of statement text per task when resolving columns.
TASK_STATEMENT_BYTES = 8 * 1024 * 1024

_LIKE = r"""(?i)(?<!\w)like(?=\s*+['"]{})"""


def resolve_columns(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per query shape, base table column, `usage` and `comparison` type.

    `comparison` is equality, range or order if an index on the column could be used, and other if not.
    Each name resolves to the nearest table in scope that declares it, and is then traced through
    views (`via_view`). Without a definition, it is kept only if there is a single candidate table;
    it is then not `verified` and has no `column_type`. `position` is its position in the statement.
    """
    return _aggregate_column_usages(
        _extract_column_usages(events, definitions), SHAPE_KEYS
    )


def resolve_columns_by_variant(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the same as `resolve_columns` for each `variant` of a shape, partitioned by `VARIANT_KEY`."""
    return _aggregate_column_usages(
        _extract_column_usages(events, definitions).repartition(*VARIANT_KEY),
        VARIANT_KEY,
    )


def variant() -> Column:
    """Hash the database, tables and leading LIKE wildcards to distinguish differing column usage within a shape."""
    leading_wildcards = F.regexp_extract_all(
        "sql_text", F.lit(_LIKE.format("([%_]?)")), 1
    )
    return F.xxhash64(
        "db",
        referenced_tables(),
        F.transform(leading_wildcards, lambda char: char != ""),
    ).alias("variant")


def _aggregate_column_usages(usages: DataFrame, statement_keys: list[str]) -> DataFrame:
    return usages.groupBy(*statement_keys, *USE).agg(
        F.expr("max(column_type) AS column_type"),
        F.expr("min(mention_no) + 1 AS position"),
        F.expr("bool_and(via_view) AS via_view"),
        F.expr("max(column_type) IS NOT NULL AS verified"),
    )


def _extract_column_usages(events: DataFrame, definitions: DataFrame) -> DataFrame:
    statements = materialize(_get_slowest_texts(events).selectExpr("*", TEXT_ID_EXPR))
    relations = materialize(_build_catalog(definitions))
    views = relations.filter("in_view")
    texts = (
        statements.select("text_id", "text")
        .unionAll(views.select("text_id", "text"))
        .distinct()
    )
    mentions = materialize(column_mentions(texts))

    outputs = mentions.filter("usage = 'output'")
    view_columns = outputs.groupBy("text_id").agg(
        F.expr(
            "collect_set(struct(detail AS column_name, string(NULL) AS column_type)) AS columns"
        )
    )
    views_with_columns = lookup_join(
        views.drop("columns"), view_columns, ["text_id"], "left"
    )
    catalog = (
        relations.filter("NOT in_view")
        .unionByName(views_with_columns)
        .drop("text", "text_id")
    )

    usages = lookup_join(
        statements.drop("text"), mentions.filter("usage != 'output'"), ["text_id"]
    )
    # Every window partition falls within one statement, so the windows all reuse this shuffle.
    num_partitions = estimate_text_partitions(statements, "text", TASK_STATEMENT_BYTES)
    candidates = _with_declared_columns(usages, catalog).repartition(
        num_partitions, *VARIANT_KEY
    )
    resolved = _classify_join_or_filter(
        _resolve_column_tables(candidates, ["query_id", "variant"])
    )
    usage_cols = [*VARIANT_KEY, "usage", "comparison", "mention_no"]
    resolved = stage(
        resolved.withColumnRenamed("detail", "comparison").select(
            *usage_cols, "column_key", "owner.*"
        )
    )

    view_usages = resolved.filter("in_view")
    lineage = _resolve_view_lineage(
        _filter_required_view_outputs(view_usages, views, outputs), catalog
    )
    traced = lookup_join(view_usages, lineage, [*TABLE_KEYS, "column_key"]).selectExpr(
        *usage_cols, "base.*", "true AS via_view"
    )
    return (
        resolved.filter("NOT in_view")
        .drop("column_key")
        .withColumn("via_view", F.lit(False))
        .unionByName(traced)
    )


def _classify_join_or_filter(usages: DataFrame) -> DataFrame:
    """Classify column-to-column comparisons as joins if their table references differ, otherwise as filters.

    An index cannot be used to compare two columns from the same table reference.
    """

    def has_multiple_values(column: str, *extra_keys: str) -> Column:
        predicate_window = Window.partitionBy(*VARIANT_KEY, "predicate", *extra_keys)
        return F.min(column).over(predicate_window) < F.max(column).over(
            predicate_window
        )

    compares_columns = F.col("usage") == "compare"
    is_join = has_multiple_values("reference")
    is_indexable = is_join & ~has_multiple_values("operand", "reference")
    return usages.withColumns(
        {
            "detail": F.when(compares_columns & ~is_indexable, "other").otherwise(
                F.col("detail")
            ),
            "usage": F.when(compares_columns & is_join, "join")
            .when(compares_columns, "filter")
            .otherwise(F.col("usage")),
        }
    )


def _get_slowest_texts(events: DataFrame) -> DataFrame:
    """Return the normalized SQL text of the slowest event per shape and `variant`."""
    slowest = (
        get_valid_events(events)
        .groupBy(*SHAPE_KEYS, variant(), "db")
        .agg(
            F.expr(
                "min(struct(-query_time_us, event_id, sql_text)).sql_text AS sql_text"
            )
        )
    )
    # LIKE with a leading wildcard cannot use an index, so mark it as RLIKE before the pattern is masked.
    marked = F.regexp_replace("sql_text", _LIKE.format("[%_]"), "rlike")
    # Masking numbers and value lists makes a shape's texts mostly identical across servers.
    text = F.regexp_replace(mask_literals(marked), r"\([\s?,.0-9-]++\)", "(?)")
    text = F.regexp_replace(
        F.regexp_replace(text, r"([=<>])\s*+[0-9?][\w.]*+", "$1 ?"),
        r"\s*?[\t\n\r]\s*+|;\z",
        " ",
    )
    return slowest.select(*SHAPE_KEYS, "variant", "db", F.trim(text).alias("text"))


def _build_catalog(definitions: DataFrame) -> DataFrame:
    """Return one row per defined table (with its `columns`) or view (with its `text`)."""
    ddl = F.col("ddl")
    return (
        repartition_if_small(
            definitions.filter(is_table(ddl) | is_view(ddl)), *TABLE_KEYS
        )
        .dropDuplicates(TABLE_KEYS)
        .select(
            *TABLE_KEYS,
            is_view(ddl).alias("in_view"),
            declared_columns(ddl).alias("columns"),
            F.when(is_view(ddl), mask_literals(ddl)).alias("text"),
        )
        .selectExpr("*", TEXT_ID_EXPR)
    )


def _with_declared_columns(mentions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the column definition (`declared`) and `in_view` from each candidate table, or null if undefined."""
    return lookup_join(
        mentions.withColumn("db", F.coalesce("named_db", "db")),
        catalog,
        TABLE_KEYS,
        "left",
    ).selectExpr(
        "* EXCEPT (columns)",
        "get(filter(columns, one -> lower(one.column_name) = column_key), 0) AS declared",
    )


def _resolve_column_tables(
    candidates: DataFrame, statement_keys: list[str]
) -> DataFrame:
    """Resolve each mention to the nearest tables that declare the column, or else to the only undefined candidate."""
    # Each window partition holds the in-scope tables for one column reference in one statement.
    mention_window = Window.partitionBy(
        "collection_id", *statement_keys, "mention_no", "usage"
    )
    owner_sql = """struct(db, table_name, coalesce(declared.column_name, column_key) AS column_name, declared.column_type,
                      in_view IS TRUE AS in_view)"""
    return (
        candidates.withColumns(
            {
                "nearest": F.min(F.expr("if(declared IS NULL, NULL, distance)")).over(
                    mention_window
                ),
                "rivals": F.count_if(
                    F.expr("declared IS NOT NULL OR in_view IS NULL")
                ).over(mention_window),
            }
        )
        .filter(
            "if(declared IS NULL, in_view IS NULL AND rivals = 1, distance = nearest)"
        )
        .withColumn("owner", F.expr(owner_sql))
    )


def _filter_required_view_outputs(
    usages: DataFrame, views: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return the view outputs referenced by `usages`, plus all outputs of views that another view reads."""
    views = views.selectExpr(*TABLE_KEYS, "(db, table_name) AS view", "text_id")
    text_dependencies = outputs.selectExpr(
        "text_id", "named_db", "table_name AS read_name"
    ).distinct()
    view_dependencies = lookup_join(views, text_dependencies, ["text_id"]).selectExpr(
        "collection_id", "coalesce(named_db, db)", "read_name", "NULL", "true"
    )
    required = (
        usages.selectExpr(*TABLE_KEYS, "column_key", "false AS is_nested")
        .unionAll(view_dependencies)
        .groupBy(*TABLE_KEYS)
        .agg(
            F.collect_set("column_key").alias("named"),
            F.bool_or("is_nested").alias("is_nested"),
        )
    )
    view_outputs = lookup_join(
        lookup_join(views, required, TABLE_KEYS).drop("table_name"),
        outputs,
        ["text_id"],
    )
    return view_outputs.filter("is_nested OR array_contains(named, detail)")


def _resolve_view_lineage(outputs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each view column to its base table columns (`base`), through nested views of any depth."""
    edges = _resolve_column_tables(
        _with_declared_columns(outputs, catalog), ["view"]
    ).selectExpr(
        "collection_id",
        "struct(view.*, detail AS column_name, string(NULL) AS column_type, true AS in_view) AS source",
        "owner AS target",
    )
    return (
        compute_shortest_path_lengths(edges, ["collection_id"])
        .filter("NOT target.in_view")
        .selectExpr(
            "collection_id",
            "source.db",
            "source.table_name",
            "source.column_name AS column_key",
            "target AS base",
        )
    )
