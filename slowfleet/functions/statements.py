"""Column expressions that extract fingerprints, table names and LIKE patterns from SQL text.

All patterns use possessive quantifiers, so strings and lists of any length are matched without
backtracking and without growing the JVM stack. A truncated statement can contain thousands of
unclosed delimiters, each of which would trigger a scan to the end of the text. They are found in
one pass beforehand and tagged with the `_DEAD` marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_TEXT_BYTES = 1024
IDENTIFIER = r"(?:\w++|`[^`]++`)"
QUALIFIED_NAME = rf"{IDENTIFIER}(?:\.{IDENTIFIER})?"

# Markers start with a Unicode noncharacter reserved for internal use. Occurrences in the input are escaped.
_SENTINEL = "\uffff"
_ESCAPED_MARK = f"{_SENTINEL}+"
_DEAD = f"{_SENTINEL}!"

_BACKTICKED = r"`[^`]*+`"
_STRING = rf"""'(?!{_DEAD})(?:[^'\\]++|\\.|'')*+'|"(?!{_DEAD})(?:[^"\\]++|\\.|"")*+\""""
_COMMENT = r"/\*(?:[^*]++|\*(?!/))*+\*/|(?:-- |#)[^\n]*+"

# Each match starts where the previous one ended and consumes whole tokens, so quotes inside
# comments or identifiers, and comment delimiters inside identifiers, are ignored.
_UP_TO_STRING = rf"""(?s)\G((?:(?>[^'"`/#-]+)|{_BACKTICKED}|{_COMMENT}|(?!{_STRING}).)*+)(?:{_STRING})"""
_UP_TO_COMMENT = rf"(?s)\G((?:[^`/#-]++|{_BACKTICKED}|(?!{_COMMENT}).)*+)(?:{_COMMENT})"

# Matching a token's first character before the lookbehind lets the regex engine skip ahead quickly.
_NUMBER = (
    r"[0-9](?<!\w.)(?:(?<=0)x[0-9a-f]++|[0-9]*+(?:\.[0-9]++)?(?:e[+-]?[0-9]++)?)(?!\w)"
)
_IRREGULAR_WHITESPACE = r"\s(?:\s++|(?<! ))"
_PLACEHOLDER_LIST = r"\( ?\?(?: ?, ?\?)*+ ?\)"
_VALUE_LISTS = rf"([iv](?<!\w.)(?:(?<=i)n|(?<=v)alues)) ?{_PLACEHOLDER_LIST}(?: ?, ?{_PLACEHOLDER_LIST})*+"

# Skipping characters that can't start a keyword is faster than trying the keywords at every position.
_TABLE_KEYWORD = rf"(?i:from|join|into)(?<!\w....)(?=\s++{IDENTIFIER})"
_UP_TO_TABLE_KEYWORD = rf"(?:(?>[^FJIfji]+)|(?!{_TABLE_KEYWORD}).)*+{_TABLE_KEYWORD}"
_TABLE_NAME = (
    rf"(?s)\G(?:\A\W*+(?i:update)|{_UP_TO_TABLE_KEYWORD})\s++({QUALIFIED_NAME})"
)
_LIKE = r"(?<!\w)(?i:like)\s*+"
_UP_TO_LIKE_OPERAND = rf"""(?s)\G(?:[^'"`/#lL-]++|{_BACKTICKED}|{_COMMENT}|{_STRING}|(?!{_LIKE}(?:{_STRING})).)*+{_LIKE}({_STRING})"""
_UP_TO_UNCLOSED_COMMENT = r"(?s)\G(?:\A.*\*(?=/))?+(?:[^/]++|/(?!\*))*+/(?=\*)"


def unclosed_quote_pattern(quote: str) -> str:
    """Build a regex that matches through each escaped quote after the last quote that could close a string."""
    closed_prefix = rf"(?:(?:[^{quote}\\]++|\\.|{quote}{quote})*+{quote})*+"
    return rf"(?s)\G((?:\A{closed_prefix})?+(?:[^{quote}\\]++|\\[^{quote}]|{quote}{quote})*+\\){quote}"


def mask_literals(sql_text: Column) -> Column:
    """Replace string literals with `?` and comments with a space, keeping case, identifiers and unclosed delimiters."""
    without_strings = F.regexp_replace(
        _mark_unclosed_delimiters(sql_text), _UP_TO_STRING, "$1?"
    )
    may_have_comment = (
        sql_text.contains("/*") | sql_text.contains("-- ") | sql_text.contains("#")
    )
    without_comments = F.regexp_replace(without_strings, _UP_TO_COMMENT, "$1 ")
    return _remove_markers(
        F.when(may_have_comment, without_comments).otherwise(without_strings)
    )


def fingerprint(masked_sql: Column) -> Column:
    """Fingerprint the output of `mask_literals` by normalizing numbers, case, whitespace and value lists."""
    text = F.regexp_replace(F.lower(masked_sql), _NUMBER, "?")
    text = F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")
    text = F.regexp_replace(text, _VALUE_LISTS, "$1 (?+)")
    return F.rtrim(F.regexp_replace(F.trim(text), r";\z", ""))


def query_id(shape: Column) -> Column:
    """Return a fingerprint's id: its MD5 hash in uppercase hex."""
    return F.upper(F.md5(shape))


def is_write(shape: Column) -> Column:
    """Return whether statements with this fingerprint modify rows."""
    return shape.rlike("^(?:insert|replace|update|delete)")


def is_explainable(shape: Column) -> Column:
    """Return whether the server can EXPLAIN statements with this fingerprint."""
    return shape.rlike("^(?:select|with|insert|replace|update|delete)")


def parse_table_name(name: Column, default_db: Column) -> Column:
    """Parse `table` or `db.table`, optionally backtick-quoted, into struct<db, table_name>."""
    has_dot = name.contains(".")
    db = F.when(
        has_dot, F.get(F.regexp_extract_all(name, F.lit(rf"\A({IDENTIFIER})\."), 1), 0)
    )
    table = F.when(has_dot, F.regexp_replace(name, rf"\A{IDENTIFIER}\.", "")).otherwise(
        name
    )
    return F.struct(
        F.coalesce(without_backticks(db), default_db).alias("db"),
        without_backticks(table).alias("table_name"),
    )


def extract_raw_table_names(masked_sql: Column) -> Column:
    """Extract the table names used by `extract_tables` verbatim, including duplicates."""
    return F.regexp_extract_all(masked_sql, F.lit(_TABLE_NAME), 1)


def extract_tables(masked_sql: Column, default_db: Column) -> Column:
    """Extract the distinct tables after FROM, JOIN, INTO or a leading UPDATE, as array<struct<db, table_name>>.

    This is a heuristic, not a full parser: it misses tables after a comma and treats CTE names as tables.
    """
    names = extract_raw_table_names(masked_sql)
    return F.array_distinct(
        F.transform(names, lambda name: parse_table_name(name, default_db))
    )


def like_patterns(sql_text: Column) -> Column:
    """Extract the non-empty string literals that directly follow LIKE, verbatim but without the enclosing quotes."""
    operands = F.regexp_extract_all(
        _mark_unclosed_delimiters(sql_text), F.lit(_UP_TO_LIKE_OPERAND), 1
    )
    non_empty = F.filter(operands, lambda text: F.length(text) > 2)
    return F.transform(
        non_empty,
        lambda text: _remove_markers(F.substring(text, 2, F.length(text) - 2)),
    )


def without_backticks(name: Column) -> Column:
    """Remove every backtick."""
    return F.replace(name, F.lit("`"))


def quote_identifier(name: Column) -> Column:
    """Backtick-quote an identifier for use in a SQL statement."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def _mark_unclosed_delimiters(sql_text: Column) -> Column:
    """Tag unclosed delimiters with `_DEAD`. The markers only affect performance, so short texts skip the scan."""
    marked = escaped = F.replace(sql_text, F.lit(_SENTINEL), F.lit(_ESCAPED_MARK))
    for pattern in (
        unclosed_quote_pattern("'"),
        unclosed_quote_pattern('"'),
        _UP_TO_UNCLOSED_COMMENT,
    ):
        marked = F.regexp_replace(marked, pattern, f"$0{_DEAD}")
    return F.when(F.octet_length(sql_text) > SHORT_TEXT_BYTES, marked).otherwise(
        escaped
    )


def _remove_markers(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit(_DEAD)), F.lit(_ESCAPED_MARK), F.lit(_SENTINEL)
    )
