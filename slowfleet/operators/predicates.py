"""Classify how an index could be used for each column in a condition.

A condition is split into predicates on AND and OR. A column is sargable (can use an index) if it is a
bare operand of its predicate's only comparison, unless the predicate is negated or is part of a
disjunction. Parentheses are ignored only when they just group predicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.operators.statement_tokens import ITEM_KEYS, OR_OPERATORS, is_one_of

# SQL comparison operators, grouped by the type of index lookup they support.
EQUALITY_OPERATORS = "= <=> in is"
RANGE_OPERATORS = "< <= > >= between like"
OTHER_COMPARISON_OPERATORS = "<> != regexp rlike"
# These operators can't use an index on their right operand.
ONE_SIDED_OPERATORS = "in is like"
LOGICAL_OPERATORS = f"and && {OR_OPERATORS}"


def with_comparisons(tokens: DataFrame) -> DataFrame:
    """Add `predicate`, `operand` and the `comparison` type (null if not sargable) to `tokenize_statements` output.

    `meets_column` is true if another operand also contains a column, and `meets_query` if one is IN (SELECT ...).
    """
    predicate_window = Window.partitionBy(*ITEM_KEYS, "predicate")
    is_top_level = F.col("hidden_by") == 0
    is_operator = is_top_level & is_one_of(
        f"{EQUALITY_OPERATORS} {RANGE_OPERATORS} {OTHER_COMPARISON_OPERATORS}"
    )
    is_not_null = F.expr("previous = 'is' AND word = 'not' AND following = 'null'")
    column_operand = F.when(F.col("is_column"), F.col("operand"))
    annotated = _with_predicates(_with_operands(tokens)).withColumns(
        {
            "operator": F.when(
                F.count_if(is_operator).over(predicate_window) == 1,
                F.max(F.when(is_operator, F.col("word"))).over(predicate_window),
            ),
            "is_negated": F.bool_or(
                is_top_level & is_one_of("not !") & ~is_not_null
            ).over(predicate_window),
            "is_not_null": F.bool_or(is_top_level & is_not_null).over(predicate_window),
            "meets_column": F.min(column_operand).over(predicate_window)
            < F.max(column_operand).over(predicate_window),
            "meets_query": F.bool_or(
                F.expr("inner_block IS NOT NULL AND previous = 'in'")
            ).over(predicate_window),
        }
    )
    follows_operator = F.col("previous") == F.col("operator")
    precedes_operator = F.col("following") == F.col("operator")
    is_bare_operand = is_top_level & (
        _is_predicate_start("previous")
        | follows_operator & ~is_one_of(ONE_SIDED_OPERATORS, "operator")
    )
    is_bare_operand &= _is_predicate_end("following") | precedes_operator
    is_list_member = is_one_of("( ,", "previous") & is_one_of(", )", "following")
    is_row_member = is_list_member & F.col("in_row") & (F.col("hidden_by") == 1)
    comparison_type = F.when(
        F.col("is_not_null") | is_one_of(RANGE_OPERATORS, "operator"), "range"
    ).when(is_one_of(EQUALITY_OPERATORS, "operator"), "equality")
    is_sargable = (
        (is_bare_operand | is_row_member)
        & ~F.col("is_negated")
        & ~F.col("is_alternative")
    )
    return annotated.withColumn("comparison", F.when(is_sargable, comparison_type))


def _is_predicate_start(neighbour_col: str) -> Column:
    return (F.col(neighbour_col) == "") | is_one_of(
        f"( {LOGICAL_OPERATORS}", neighbour_col
    )


def _is_predicate_end(neighbour_col: str) -> Column:
    return (F.col(neighbour_col) == "") | is_one_of(
        f") {LOGICAL_OPERATORS} cross inner left natural right", neighbour_col
    )


def _with_operands(tokens: DataFrame) -> DataFrame:
    """Add `hidden_by` (nesting depth in calls, lists, arithmetic and CASE) and flag row constructors like `(a, b) IN`."""
    bracket_window = Window.partitionBy(*ITEM_KEYS, "bracket")
    is_open_bracket = F.expr("step = 1 AND query_step = 0")
    is_close_bracket = F.expr("step = -1 AND query_step = 0")
    with_bracket_context = tokens.withColumns(
        {
            "before_bracket": F.max(F.when(is_open_bracket, F.col("previous"))).over(
                bracket_window
            ),
            "after_bracket": F.max(F.when(is_close_bracket, F.col("following"))).over(
                bracket_window
            ),
        }
    )
    is_nested_expr = F.col("before_bracket").isNotNull() & ~(
        _is_predicate_start("before_bracket") & _is_predicate_end("after_bracket")
    )
    case_depth_delta = F.expr(
        "CASE word WHEN 'case' THEN 1 WHEN 'end' THEN -1 ELSE 0 END"
    )
    depth_delta = F.when(is_nested_expr, F.col("step")).otherwise(0) + case_depth_delta
    in_row_constructor = _is_predicate_start("before_bracket") & is_one_of(
        "= <=> in", "after_bracket"
    )
    return with_bracket_context.withColumns(
        {
            "hidden_by": F.sum(depth_delta).over(
                Window.partitionBy(*ITEM_KEYS).orderBy("pos")
            ),
            "in_row": in_row_constructor.eqNullSafe(True),
            "operand": F.when(in_row_constructor, F.col("bracket.pos")).otherwise(
                F.col("pos")
            ),
        }
    )


def _with_predicates(tokens: DataFrame) -> DataFrame:
    """Identify each predicate by the position of the preceding logical operator, ignoring the AND of a BETWEEN."""
    item_window = Window.partitionBy(*ITEM_KEYS).orderBy("pos")
    is_top_level = F.col("hidden_by") == 0
    keyword = F.when(
        is_top_level & is_one_of(f"between {LOGICAL_OPERATORS}"), F.col("word")
    )
    previous_keyword = F.last(keyword, ignorenulls=True).over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_separator = (
        is_top_level
        & is_one_of(LOGICAL_OPERATORS)
        & ~previous_keyword.eqNullSafe("between")
    )
    flagged = tokens.withColumn("connects", is_separator)
    return flagged.withColumn(
        "predicate", F.max(F.expr("if(connects, pos, item)")).over(item_window)
    )
