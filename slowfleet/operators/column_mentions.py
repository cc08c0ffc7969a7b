"""Extract column references from statements and find the candidate tables for each.

This step is schema-independent, so it runs once per distinct SQL text, however many servers share it.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.operators.predicates import with_comparisons
from slowfleet.operators.statement_tokens import (
    ITEM_KEYS,
    TOP_LEVEL_BLOCK,
    is_one_of,
    tokenize_statements,
)
from slowfleet.scaling.staging import materialize, estimate_text_partitions

# A task buffers its tokens for each of about ten sorts, using on the order of 100 times the size of the text.
TASK_TEXT_BYTES = 512 * 1024
SCOPE_KEY = ["text_id", "scope"]
MENTION_COLUMNS = ["text_id", "mention_no", "usage", "detail", "predicate", "operand"]
COLUMN_NAME_EXPRS = [
    "lower(try_element_at(name, -2)) AS qualifier",
    "lower(nvl(try_element_at(name, -1), word)) AS column_key",
]


def column_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per column reference and candidate table, given (text_id, text) rows.

    The output has `MENTION_COLUMNS`, `distance` (the number of scope levels out to the table), `reference`
    (the FROM item it is reached through), `named_db`, `table_name` and `column_key`. `usage` is
    filter, join, group or sort, with the comparison type as `detail`; or output, with the result
    column name as `detail`. Column-to-column comparisons are marked `compare`, since they can only
    be classified as a join or a filter once their tables are resolved.
    """
    texts = materialize(texts)
    num_partitions = estimate_text_partitions(texts, "text", TASK_TEXT_BYTES)
    tokens = materialize(
        tokenize_statements(texts.repartition(num_partitions, "text_id"))
    ).repartition(num_partitions, "text_id")
    subqueries = tokens.filter(
        "inner_block IS NOT NULL AND clause NOT IN ('from', 'with')"
    ).selectExpr(
        "text_id",
        "inner_block AS block",
        "scope AS outer_scope",
        "previous = 'in' AS is_value_list",
    )
    outputs = materialize(_extract_select_columns(tokens))
    scopes = materialize(
        _extract_sources(tokens).join(subqueries, ["text_id", "block"], "left")
    )

    common_exprs = ["NULL", "NULL", "scope", "qualifier", "column_key"]
    results = outputs.filter(f"block = {TOP_LEVEL_BLOCK}").selectExpr(
        "text_id", "pos", "'output'", "alias", *common_exprs
    )
    in_subqueries = subqueries.filter("is_value_list")
    in_subquery_outputs = outputs.filter("is_plain AND column_key != '*'").join(
        in_subqueries, ["text_id", "block"]
    )
    semi_join_mentions = in_subquery_outputs.selectExpr(
        "text_id", "pos", "'join'", "'equality'", *common_exprs
    )
    mentions = (
        _extract_column_uses(tokens, outputs)
        .unionAll(results)
        .unionAll(semi_join_mentions)
    )
    return _resolve_candidate_tables(
        mentions.selectExpr("*", "0 AS distance", "int(NULL) AS reference"),
        scopes,
        outputs,
    )


def _extract_select_columns(tokens: DataFrame) -> DataFrame:
    """Return the columns in each select item, with the item's `alias` and `ordinal`."""
    item_window = Window.partitionBy(*ITEM_KEYS)
    follows_column = F.lag("is_column", 1, False).over(item_window.orderBy("pos"))
    return (
        tokens.filter("clause = 'select'")
        .selectExpr(
            "*",
            *COLUMN_NAME_EXPRS,
            "following = '' AND (is_column OR word = '*') AS names_item",
        )
        .withColumns(
            {
                "alias": F.coalesce(
                    F.max(F.expr("if(names_item, column_key, NULL)")).over(item_window),
                    F.lit(""),
                ),
                "is_alias": F.col("names_item")
                & (is_one_of("as ) end", "previous") | follows_column),
                "is_plain": F.bool_and(
                    F.col("name").isNotNull() | is_one_of("as distinct")
                ).over(item_window),
                "ordinal": F.dense_rank().over(
                    Window.partitionBy(*SCOPE_KEY).orderBy("item")
                ),
            }
        )
        .filter("(is_column OR names_item) AND NOT is_alias")
        .select(
            *SCOPE_KEY,
            "block",
            "pos",
            "alias",
            "ordinal",
            "is_plain",
            "qualifier",
            "column_key",
        )
    )


def _extract_sources(tokens: DataFrame) -> DataFrame:
    """Return each scope's `sources` with their aliases: tables, or the query blocks of derived tables and CTEs."""
    is_hint = is_one_of("use force ignore") & (F.col("previous") != "")
    items = (
        tokens.filter("clause IN ('from', 'with')")
        .withColumn(
            "in_hint",
            F.bool_or(is_hint).over(Window.partitionBy(*ITEM_KEYS).orderBy("pos")),
        )
        .groupBy(*ITEM_KEYS, "scope", "clause")
        .agg(
            F.expr(
                "sort_array(collect_list((pos, name)) FILTER (WHERE name IS NOT NULL AND NOT in_hint)).name names"
            ),
            F.expr("max(inner_block) AS inner_block"),
            F.expr("max(pos) AS last_pos"),
        )
        .selectExpr(
            "*",
            "try_element_at(get(names, 0), -2) AS named_db",
            "element_at(get(names, 0), -1) AS table_name",
        )
    )
    ctes = items.filter("clause = 'with'").selectExpr(
        "text_id AS query_text",
        "lower(table_name) AS query_name",
        "inner_block AS query_block",
        "last_pos AS defined_at",
    )
    references_cte = "text_id = query_text AND lower(table_name) = query_name AND named_db IS NULL AND defined_at < item"
    sources = (
        items.filter(
            "clause = 'from' AND (table_name IS NOT NULL OR inner_block IS NOT NULL)"
        )
        .join(ctes, F.expr(references_cte), "left")
        .selectExpr(
            *SCOPE_KEY,
            "lower(coalesce(if(inner_block IS NULL, element_at(get(names, 1), -1), NULL), table_name)) AS alias",
            "named_db",
            "table_name",
            "coalesce(inner_block, query_block) AS inner_block",
            "item",
        )
        .groupBy(*SCOPE_KEY)
        .agg(
            F.expr(
                "collect_list((alias, named_db, table_name, inner_block, item)) AS sources"
            )
        )
    )
    return (
        tokens.select(*SCOPE_KEY, "block").distinct().join(sources, SCOPE_KEY, "left")
    )


def _extract_column_uses(tokens: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the columns in predicates, GROUP BY and ORDER BY, resolving aliases and ordinals to select items."""
    clause_tokens = with_comparisons(
        tokens.filter("clause IN ('where', 'having', 'on', 'using', 'group', 'order')")
    )
    clause_tokens = clause_tokens.withColumn(
        "is_whole_item",
        F.expr(
            "clause IN ('group', 'order') AND previous = '' AND following IN ('', 'asc', 'desc')"
        ),
    )
    usages = clause_tokens.filter("is_column OR is_whole_item").selectExpr(
        *SCOPE_KEY,
        *COLUMN_NAME_EXPRS,
        "is_column",
        "pos AS mention_no",
        "predicate",
        "operand",
        """CASE WHEN clause = 'group' THEN 'group' WHEN clause = 'order' THEN 'sort'
                WHEN clause = 'using' OR meets_query THEN 'join'
                WHEN meets_column THEN 'compare'
                ELSE 'filter' END AS usage""",
        """CASE WHEN is_whole_item THEN 'order' WHEN clause = 'using' THEN 'equality'
                WHEN clause IN ('where', 'on') THEN comparison END AS detail""",
        "if(clause IN ('group', 'order', 'having') AND qualifier IS NULL, column_key, NULL) AS item_key",
    )
    select_items = outputs.selectExpr(
        *SCOPE_KEY,
        "explode(array(alias, string(ordinal))) AS item_key",
        "(qualifier, column_key) AS meant",
        "is_plain",
    )
    return (
        usages.join(select_items, [*SCOPE_KEY, "item_key"], "left")
        .filter("is_column OR meant IS NOT NULL")
        .withColumn(
            "detail", F.expr("if(detail IS NULL OR NOT is_plain, 'other', detail)")
        )
        .withColumn("meant", F.expr("coalesce(meant, (qualifier, column_key))"))
        .select(*MENTION_COLUMNS, "scope", "meant.*")
    )


def _resolve_candidate_tables(
    pending: DataFrame, scopes: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Resolve each name in its own scope, then in outer scopes and derived tables, one nesting level per iteration."""
    inner_columns = outputs.selectExpr(
        "text_id",
        "block AS inner_block",
        "alias AS output",
        "scope",
        "qualifier",
        "column_key AS inner_key",
    )
    sources_sql = "nvl(filter(sources, source -> qualifier IS NULL OR source.alias = qualifier), array()) AS owners"
    resolved = []
    while True:
        with_sources = materialize(
            pending.join(scopes, SCOPE_KEY).selectExpr(
                *MENTION_COLUMNS,
                "distance",
                "reference",
                "qualifier",
                "column_key",
                "outer_scope",
                sources_sql,
            )
        )
        candidates = with_sources.selectExpr(
            *MENTION_COLUMNS, "distance", "reference", "column_key", "inline(owners)"
        )
        candidates = candidates.withColumn(
            "reference", F.coalesce("reference", "item")
        ).drop("item")
        resolved.append(
            candidates.filter("inner_block IS NULL").drop("alias", "inner_block")
        )

        needs_outer_lookup = (
            "outer_scope IS NOT NULL AND (qualifier IS NULL OR size(owners) = 0)"
        )
        if with_sources.filter(
            f"{needs_outer_lookup} OR array_max(owners.inner_block) IS NOT NULL"
        ).isEmpty():
            return reduce(DataFrame.unionByName, resolved).distinct()
        outer_mentions = with_sources.filter(needs_outer_lookup).selectExpr(
            *MENTION_COLUMNS,
            "outer_scope AS scope",
            "qualifier",
            "column_key",
            "distance + 1 AS distance",
            "reference",
        )
        inner_mentions = (
            candidates.withColumn(
                "output", F.expr("explode(array_distinct(array(column_key, '*')))")
            )
            .join(inner_columns, ["text_id", "inner_block", "output"])
            .withColumn("column_key", F.expr("if(output = '*', column_key, inner_key)"))
            .select(*pending.columns)
        )
        pending = outer_mentions.unionByName(inner_mentions).distinct()
