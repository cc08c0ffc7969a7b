"""Mask literals in execution plans so that the plans can be shared.

If a value is quoted anywhere in a collection's plans, every occurrence in them, quoted or not, is
replaced by a code for its format. Values that are never quoted, or that span lines, are not
detected; `audit_leaks` checks for remaining sensitive values.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slowfleet.functions import replacement
from slowfleet.functions.literals import (
    condition_values,
    literal_code,
    single_quoted_values,
)
from slowfleet.functions.plan_text import is_plan_file
from slowfleet.scaling.groups import broadcast_if_small, get_max_group_rows
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import (
    GroupFunction,
    register_pickle_by_value,
    flat_map_sorted_groups,
)
from slowfleet.scaling.staging import materialize, repartition_if_small

FILE_KEYS = ["collection_id", "file_name"]
BUCKET_KEYS = ["collection_id", "bucket"]
BUCKET_SCHEMA = "collection_id bigint, bucket bigint"
MASKED_SCHEMA = "collection_id bigint, file_name string, masked_text string"

# Converts the session's row limit to a per-task byte limit, applied separately to literals and plan text.
BYTES_PER_ROW = 40
# Only a few tasks replicate each dictionary, so cap its replicated size at this multiple of the per-task limit.
MAX_DICTIONARY_COPIES = 64

# Regexes for sensitive values that masking may have missed.
LEAK_PATTERNS = {
    "email": r"@(?<=[A-Za-z0-9]@)[A-Za-z0-9-]++\.[A-Za-z]",
    "long_number": r"[0-9]{9}",
    "hex_value": r"0x[0-9A-Fa-f]{8}",
}

register_pickle_by_value(replacement.__name__)


def filter_readable_plans(plan_files: DataFrame) -> DataFrame:
    """Return the readable plans, excluding other files in a collection's folder.

    Duplicates may remain. Most downstream steps deduplicate a much smaller result or are unaffected by them.
    """
    plans = plan_files.where(
        F.col("plan_text").isNotNull() & is_plan_file(F.col("file_name"))
    )
    return repartition_if_small(plans.select(*FILE_KEYS, "plan_text"), *FILE_KEYS)


def split_into_numbered_lines(
    files: DataFrame, text_column: str = "plan_text"
) -> DataFrame:
    """Return (collection_id, file_name, line_no, line), splitting only on line feeds and ignoring a trailing one."""
    lines = F.split(F.regexp_replace(text_column, r"\n\z", ""), "\n")
    exploded = files.where(F.col(text_column) != "").select(
        *FILE_KEYS, F.posexplode(lines).alias("index", "line")
    )
    return exploded.selectExpr(*FILE_KEYS, "index + 1 AS line_no", "line")


def extract_single_quoted_literals(lines: DataFrame) -> DataFrame:
    """Return each collection's distinct single-quoted values."""
    return _extract_distinct_literals(lines, single_quoted_values(F.col("line")))


def extract_condition_literals(lines: DataFrame) -> DataFrame:
    """Return each collection's distinct double-quoted values from condition and message lines."""
    return _extract_distinct_literals(lines, condition_values(F.col("line")))


def build_dictionary(lines: DataFrame) -> DataFrame:
    """Return (collection_id, literal, code) for single-quoted and condition literals. The output is not masked."""
    values = F.concat(
        single_quoted_values(F.col("line")), condition_values(F.col("line"))
    )
    return _extract_distinct_literals(lines, values).withColumn(
        "code", literal_code(F.col("literal"))
    )


def sanitize_plans(plan_files: DataFrame) -> DataFrame:
    """Return (collection_id, file_name, masked_text) for every plan, masked with its collection's literals."""
    plans = filter_readable_plans(plan_files)
    return mask_plans(plans, build_dictionary(split_into_numbered_lines(plans)))


def mask_plans(plans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace dictionary literals in `filter_readable_plans` rows, longest first, never rewriting an inserted code.

    A collection's plans are hash-partitioned into buckets of bounded size, and a task masks a bucket
    in one pass over its text. A dictionary that fits in a task is replicated to each of its
    collection's buckets. For larger dictionaries, each bucket receives only the literals that occur
    in it. In both cases the cost is linear in the size of the text.
    """
    max_task_bytes = get_max_group_rows(plans.sparkSession) * BYTES_PER_ROW
    dictionary = materialize(dictionary)
    sizes = materialize(
        plans.selectExpr(
            "collection_id",
            "octet_length(plan_text) AS text_bytes",
            "0 AS literal_bytes",
        )
        .unionAll(dictionary.selectExpr("collection_id", "0", "octet_length(literal)"))
        .groupBy("collection_id")
        .agg(
            F.expr(f"sum(text_bytes) DIV {max_task_bytes} + 1 AS buckets"),
            F.sum("literal_bytes").alias("size"),
        )
        .withColumn(
            "fits",
            F.expr(
                f"size <= {max_task_bytes} AND size <= {max_task_bytes * MAX_DICTIONARY_COPIES} / buckets"
            ),
        )
    )
    all_dictionaries_fit = sizes.where("NOT fits").isEmpty()
    sizes = broadcast_if_small(sizes)
    plans = lookup_join(plans, sizes, ["collection_id"])
    plans = plans.withColumn("bucket", F.expr("pmod(xxhash64(file_name), buckets)"))
    dictionary = lookup_join(dictionary, sizes, ["collection_id"])

    replicated_literals = dictionary.where("fits").selectExpr(
        "collection_id",
        "explode(sequence(0, buckets - 1)) AS bucket",
        "literal",
        "code",
    )
    bucket_rows = replicated_literals.selectExpr(
        *BUCKET_KEYS, "false AS is_plan", "literal AS name", "code AS content"
    ).unionAll(
        plans.where("fits").selectExpr(*BUCKET_KEYS, "true", "file_name", "plan_text")
    )
    masked = flat_map_sorted_groups(
        bucket_rows, BUCKET_KEYS, ["is_plan"], replacement.mask_bucket, MASKED_SCHEMA
    )
    if all_dictionaries_fit:
        return masked
    return masked.unionByName(
        _mask_with_routed_literals(
            plans.where("NOT fits"), dictionary.where("NOT fits")
        )
    )


def audit_leaks(masked_plans: DataFrame, definitions: DataFrame) -> DataFrame:
    """Count the lines matching each leak pattern, per masked plan or definition. Matched values are not returned."""
    object_keys = ["collection_id", "source", "db", "object_name"]
    combined_pattern = "|".join(LEAK_PATTERNS.values())
    flagged_plans = masked_plans.selectExpr(
        "collection_id",
        "'plan' AS source",
        "'' AS db",
        "file_name AS object_name",
        "masked_text AS text",
    ).where(F.col("text").rlike(combined_pattern))
    flagged_definitions = definitions.where(
        F.col("ddl").rlike(combined_pattern)
    ).selectExpr(
        "collection_id",
        "'definition' AS source",
        "db",
        "table_name AS object_name",
        "ddl AS text",
    )
    leak_kinds = F.array(
        *[
            F.when(F.col("line").rlike(pattern), kind)
            for kind, pattern in LEAK_PATTERNS.items()
        ]
    )
    return (
        flagged_plans.unionByName(flagged_definitions.distinct())
        .select(
            *object_keys, F.posexplode(F.split("text", "\n")).alias("index", "line")
        )
        .select(*object_keys, "index", F.explode(leak_kinds).alias("kind"))
        .where("kind IS NOT NULL")
        .groupBy(*object_keys, "kind")
        .agg(
            F.expr("count(*) AS line_count"), F.expr("min(index) + 1 AS first_line_no")
        )
    )


def _extract_distinct_literals(lines: DataFrame, values: Column) -> DataFrame:
    return lines.select("collection_id", F.explode(values).alias("literal")).distinct()


def _mask_with_routed_literals(plans: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Mask each bucket with only the literals it contains, using two equi-joins to avoid pairing literals with plans.

    The first join finds which of a bucket's short substrings are literal prefixes (anchors), and the
    lengths of those literals; a Bloom filter drops nearly all other substrings beforehand. Candidate
    substrings are extracted at each anchor, and the second join keeps those that are literals.
    Thousands of literals with the same prefix and length, such as dates, need only one candidate.
    All three passes reuse one shuffle of the text.
    """
    width_clauses = " ".join(
        f"WHEN length(literal) >= {width} THEN {width}"
        for width in replacement.ANCHOR_WIDTHS
    )
    by_anchor = dictionary.groupBy(
        "collection_id", F.expr(f"left(literal, CASE {width_clauses} END) AS anchor")
    )
    lengths_by_anchor = materialize(
        by_anchor.agg(F.expr("collect_set(length(literal)) AS lengths"))
    )
    literal_hashes = dictionary.selectExpr(
        "collection_id", "unhex(md5(literal)) AS digest", "literal", "code"
    )
    for_each_bucket = partial(
        _beside_plans, plans.select(*BUCKET_KEYS, "file_name", "plan_text")
    )

    find_anchors = partial(
        replacement.possible_anchors, _build_anchor_filter(lengths_by_anchor)
    )
    empty_patterns = plans.sparkSession.createDataFrame(
        [], f"{BUCKET_SCHEMA}, name string, content string"
    )
    substrings = for_each_bucket(
        empty_patterns, find_anchors, f"{BUCKET_SCHEMA}, anchor string"
    )
    anchors = lookup_join(substrings, lengths_by_anchor, ["collection_id", "anchor"])
    candidate_hashes = for_each_bucket(
        anchors, replacement.cuts_at_anchors, f"{BUCKET_SCHEMA}, digest binary"
    )
    literals = lookup_join(
        candidate_hashes, literal_hashes, ["collection_id", "digest"]
    ).drop("digest")
    return for_each_bucket(literals, replacement.mask_bucket, MASKED_SCHEMA)


def _build_anchor_filter(anchors: DataFrame) -> np.ndarray:
    bit_index = F.arrow_udf(replacement.anchor_bits, "bigint")("anchor").alias("bit")
    nonzero_words = (
        anchors.select(bit_index)
        .groupBy(F.expr("bit >> 6"))
        .agg(F.expr("bit_or(1L << int(bit & 63))"))
        .toArrow()
    )
    bitset = np.zeros(1 << (replacement.LOG_FILTER_BITS - 6), np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitset


def _beside_plans(
    plans: DataFrame, patterns: DataFrame, function: GroupFunction, schema: str
) -> DataFrame:
    """Apply a `replacement` function to each bucket. Both inputs must have two columns after the bucket keys."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(
        key: tuple, plan_rows: pa.Table, pattern_rows: pa.Table
    ) -> pa.Table:
        rows = itertools.chain.from_iterable(
            zip(itertools.repeat(is_plan), table[-2].to_pylist(), table[-1].to_pylist())
            for is_plan, table in ((False, pattern_rows), (True, plan_rows))
        )
        results = function(tuple(part.as_py() for part in key), rows)
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in results], arrow_schema
        )

    return (
        plans.groupBy(*BUCKET_KEYS)
        .cogroup(patterns.groupBy(*BUCKET_KEYS))
        .applyInArrow(process_bucket, schema)
    )
