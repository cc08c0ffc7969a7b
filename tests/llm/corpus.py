"""Small test corpora. All texts, pages, insults and chat turns here are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.portable_sql import portable_sql
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row text_hash digest words template window lines spans start count data home copies fingerprint features
    probability prediction label score pos col mean draw page payload content original size before _word""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sequence of lowercase words that is unique to the seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ké la mo nu pö ra si tu vé xa zo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: list, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    names = [
        name
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in overwritten_columns
    ]
    assert list(result.select(*[f"`{name}`" for name in names]).first()) == names


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_reference_sql(query_name: str, corpus_dir: Path) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    return sort_rows(connection.execute(portable_sql(query_name)).fetchall())


def assert_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
    )
