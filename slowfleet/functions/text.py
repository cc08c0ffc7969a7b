"""Column expressions that normalize names and parse numbers without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\f\v"


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; `trim` only removes spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def strip_trailing_comma(text: Column) -> Column:
    """Remove a single trailing comma."""
    return F.regexp_replace(text, r",\z", "")


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a setting or counter name for comparison."""
    return F.lower(F.trim(name))


def parse_unsigned_number(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double. Return null for any other input."""
    return F.regexp_extract(text, r"\A[0-9]++(?:\.[0-9]++)?\z", 0).try_cast("double")


def parse_unsigned_integer(text: Column) -> Column:
    """Parse ASCII digits, optionally space-padded, as a bigint. Return null for other input or on overflow."""
    return F.regexp_extract(text, r"\A *+([0-9]++) *+\z", 1).try_cast("bigint")
