"""Tokenize statements and use window functions to assign each token to its subquery, clause and list item.

Every window is scoped to one statement, which bounds its size and avoids a shuffle for input partitioned by `text_id`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slowfleet.functions.statements import without_backticks

TOP_LEVEL_BLOCK = -1
ITEM_KEYS = ["text_id", "item"]
OR_OPERATORS = "or xor ||"

_IDENTIFIER_PATTERN = r"(?:`[^`]++`|[\p{L}_][\p{L}\p{N}_$]*+)"
_TOKEN_PATTERN = rf"{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*+(?:\.\*)?|[@\w][\w.]*+|[<>=!]++|&&|\|\||\S"

# SQL keywords: those that start a clause, those that start a new scope, and others that are not identifiers.
_CLAUSE_KEYWORDS = "with select from update where having group order using set into values limit for lock window duplicate"
_JOIN_KEYWORDS = "join straight_join on"
_SET_OPERATORS = "union except intersect"
_OTHER_KEYWORDS = """all and any as asc between binary by case collate cross current_date current_time current_timestamp
    desc distinct div else end escape exists false force from ignore in inner interval is lateral left like low_priority
    mod natural not null or outer over partition recursive regexp right rlike rollup then true use when xor"""


def is_one_of(words: str, column: str = "word") -> Column:
    """Return whether a lowercase token is in a whitespace-separated list of words."""
    return F.col(column).isin(words.split())


def tokenize_statements(statements: DataFrame) -> DataFrame:
    """Tokenize (text_id, text) rows with masked literals, returning one row per token of each clause item.

    `block` identifies the innermost subquery, `scope` its UNION branch, and `item` the list item or
    condition within its `clause`. A subquery appears in its parent as a single token with `inner_block` set.
    """
    tokens = statements.select(
        "text_id",
        F.posexplode(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)).alias(
            "pos", "token"
        ),
    )
    item_tokens = _with_clauses(
        _with_blocks(tokens.withColumn("word", F.lower("token")))
    )
    name_parts = F.transform(
        F.regexp_extract_all("token", F.lit("`[^`]++`|[^.`]++"), 0), without_backticks
    )
    item_window = _token_order_window("item")
    annotated = item_tokens.withColumns(
        {
            "name": F.when(
                F.col("token").rlike(rf"\A{_IDENTIFIER_PATTERN}")
                & ~is_one_of(_OTHER_KEYWORDS),
                name_parts,
            ),
            "previous": F.lag("word", 1, "").over(item_window),
            "following": F.lead("word", 1, "").over(item_window),
            "is_unit": F.lag("word", 2, "").over(item_window) == "interval",
        }
    )
    is_column = F.expr(
        "name IS NOT NULL AND following NOT IN ('(', '?') AND NOT is_unit"
    )
    return _with_disjunction_flag(annotated.withColumn("is_column", is_column))


def _token_order_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy("text_id", *partition_cols).orderBy("pos")


def _forward_fill(condition: Column, value: Column, *partition_cols: str) -> Column:
    return F.last(F.when(condition, value), ignorenulls=True).over(
        _token_order_window(*partition_cols)
    )


def _with_blocks(tokens: DataFrame) -> DataFrame:
    """Match parentheses by nesting depth and identify those that enclose a subquery."""
    starts_query = (
        F.lead("word", 1, "").over(_token_order_window()).isin("select", "with")
    )
    return (
        tokens.withColumn(
            "step", F.expr("CASE word WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END")
        )
        .withColumns(
            {
                "depth": F.sum("step").over(_token_order_window()),
                "starts_query": starts_query,
            }
        )
        .withColumn("level", F.expr("depth + int(step = -1)"))
        .withColumn(
            "bracket",
            _forward_fill(F.expr("step = 1"), F.struct("pos", "starts_query"), "level"),
        )
        .withColumn("query_step", F.expr("if(bracket.starts_query, step, 0)"))
        .withColumn("nesting", F.sum("query_step").over(_token_order_window()))
        .withColumn(
            "opened",
            _forward_fill(
                F.expr("query_step = 1"), F.struct("pos", "depth"), "nesting"
            ),
        )
        .selectExpr(
            "* EXCEPT (starts_query, level, nesting, opened)",
            f"coalesce(opened.pos, {TOP_LEVEL_BLOCK}) AS block",
            "depth <= coalesce(opened.depth, 0) AS is_outermost",
            "if(query_step = -1, bracket.pos, NULL) AS inner_block",
        )
    )


def _with_clauses(tokens: DataFrame) -> DataFrame:
    """Forward-fill the latest keyword and comma within each block, then drop the delimiter tokens."""
    position = F.col("pos")
    is_outermost = F.col("is_outermost")
    in_compound_keyword = (F.col("word") == "update") & F.lag("word", 1, "").over(
        _token_order_window("block")
    ).isin("key", "for")
    flagged = tokens.withColumns(
        {
            "opens_scope": is_one_of(_SET_OPERATORS) | (F.col("query_step") == 1),
            "opens_clause": is_one_of(_JOIN_KEYWORDS)
            | (is_one_of(_CLAUSE_KEYWORDS) & is_outermost & ~in_compound_keyword),
        }
    )
    is_clause_boundary = F.col("opens_scope") | F.col("opens_clause")
    is_item_boundary = is_clause_boundary | ((F.col("word") == ",") & is_outermost)
    clause_sql = """
        CASE WHEN keyword.word IN ('join', 'straight_join', 'update') THEN 'from'
             WHEN keyword.word IN ('on', 'using') AND item > keyword.pos THEN 'from'
             ELSE keyword.word END"""
    return (
        flagged.withColumns(
            {
                "scope": F.coalesce(
                    _forward_fill(F.col("opens_scope"), position, "block"),
                    F.lit(TOP_LEVEL_BLOCK),
                ),
                "keyword": _forward_fill(
                    is_clause_boundary, F.struct("pos", "word"), "block"
                ),
                "item": _forward_fill(is_item_boundary, position, "block"),
            }
        )
        .filter("pos != item AND word != 'by'")
        .withColumn("clause", F.expr(clause_sql))
        .drop("opens_scope", "opens_clause", "keyword")
    )


def _with_disjunction_flag(tokens: DataFrame) -> DataFrame:
    """Flag tokens inside an OR branch, since they can't narrow an index lookup on their own."""
    is_or = is_one_of(OR_OPERATORS)
    flagged = tokens.withColumn(
        "beside_or", F.bool_or(is_or).over(Window.partitionBy(*ITEM_KEYS, "bracket"))
    )
    has_top_level_or = F.bool_or(is_or & F.col("is_outermost")).over(
        Window.partitionBy(*ITEM_KEYS)
    )
    in_nested_or = (
        F.sum(F.expr("if(beside_or, step, 0)")).over(_token_order_window("item")) > 0
    )
    return flagged.withColumn("is_alternative", has_top_level_or | in_nested_or).drop(
        "beside_or"
    )
