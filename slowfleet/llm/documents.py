"""Document schema conventions and helpers shared by the corpus operators.

A document is a row with an integer `doc_id` and a `text`; null text is treated as empty. Ids may be
null or duplicated, so results are joined back on a composite key of the id and a hash of the text.
Other columns pass through regardless of name, except that an operator's output column replaces any
input column of the same name.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["doc_id", "text_hash"]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's `KEY` columns."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return (*KEY, row), nesting the input columns in `row` to avoid name collisions with intermediate columns."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def unpack_documents(packed_docs: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse `pack_documents` and add the result columns."""
    names = [
        name
        for name in packed_docs.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    # Compute the results first: in a single projection, document columns would shadow intermediate
    # columns as lateral aliases.
    with_results = packed_docs.select(
        "row", *[value.alias(name) for name, value in result_cols.items()]
    )
    return with_results.select(
        *[F.col("row").getField(name).alias(name) for name in names], *result_cols
    )
