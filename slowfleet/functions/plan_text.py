"""Line-based parsing of EXPLAIN output that tolerates truncated or invalid JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAN_SUFFIX = ".txt"

_WHITESPACE = r"[ \t\r\f\x0B]*+"
_QUOTED_STRING = r'"[^"\n]*+"'
_NUMBER = r"[0-9]{1,18}+"


def is_plan_file(file_name: Column) -> Column:
    """Match `.txt` files with an uppercase letter, digit or comma in their name. Other `.txt` files are notes."""
    return file_name.endswith(PLAN_SUFFIX) & file_name.rlike("[A-Z0-9,]")


def extract_query_id(file_name: Column) -> Column:
    """Extract the query id from a plan file name."""
    return F.left(file_name, F.length(file_name) - len(PLAN_SUFFIX))


def parse_table_accesses(plan_text: Column) -> Column:
    """Parse table accesses, in plan order, into array<struct<table_name, access_type, index_name, estimated_rows>>."""
    sections = F.split(
        F.concat(F.lit("-\n"), plan_text),
        f"(?={_member_pattern('table_name', _QUOTED_STRING)})",
    )
    return F.transform(
        F.filter(sections, lambda _, index: index > 0),
        lambda section: F.struct(
            _extract_string_member(section, "table_name").alias("table_name"),
            _extract_string_member(section, "access_type").alias("access_type"),
            _extract_string_member(section, "key").alias("index_name"),
            F.regexp_extract(
                section, _member_pattern("rows(?:_examined_per_scan)?", _NUMBER), 1
            )
            .try_cast("bigint")
            .alias("estimated_rows"),
        ),
    )


def is_stored_table(table_name: Column) -> Column:
    """Return false for derived tables and union results, which appear in plans under names like `<derived2>`."""
    return ~table_name.startswith("<")


def _member_pattern(key_pattern: str, value_pattern: str) -> str:
    return (
        rf'\n{_WHITESPACE}"{key_pattern}": *+({value_pattern}),?{_WHITESPACE}(?![^\n])'
    )


def _extract_string_member(section: Column, key: str) -> Column:
    quoted = F.get(
        F.regexp_extract_all(section, F.lit(_member_pattern(key, _QUOTED_STRING)), 1), 0
    )
    return F.replace(quoted, F.lit('"'))
