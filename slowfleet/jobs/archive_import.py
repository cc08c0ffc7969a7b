"""Import single-server collection archives into fleet-wide tables of table definitions and optimizer costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.operators.costs import MYSQL_COST_TABLES
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import stage
from slowfleet.sinks.store import TableChange, Store, Table
from slowfleet.sources.archives import read_dumped_rows
from slowfleet.sources.exports import IMPORTED_TABLES

DEFINITIONS = IMPORTED_TABLES["table_definitions"]
COSTS = IMPORTED_TABLES["cost_rows"]
UNREADABLE_ARCHIVES = Table(
    "unreadable_archives",
    "collection_id bigint, path string, error string",
    ("collection_id",),
)

_NAME = r"(`(?:[^`]++|``)*+`|[^`.\s\;]++)"
_SHOW_CREATE_TABLE = rf"(?i)\ASHOW CREATE TABLE (?:{_NAME}\.)?{_NAME}"
_COST_TABLE = r"(?is)\Aselect \* from (?:mysql\.)?(.*?)(?: where .*|\\G)?\z"


def load_archive_folder(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Load the dumps in `archive_dir/collection_id=<n>/<yyyyMMddHHmmss>*.tar.gz`, and return all loaded rows.

    A collection's latest readable archive replaces its rows in the tables `table_definitions` and
    `cost_rows`, with which `output_dir` serves as a folder of exports. Archives that can't be read
    to their end are listed in the table `unreadable_archives`, and none of their rows is loaded.
    """
    dump_rows = stage(read_dumped_rows(spark, archive_dir))
    archives = dump_rows.filter("source IS NULL")
    latest = (
        archives.filter("error IS NULL")
        .groupBy("collection_id")
        .agg(F.expr("max((packed_at, path)).path AS path"))
    )
    latest_rows = lookup_join(dump_rows, latest, latest.columns, "left_semi")
    store = Store(spark, output_dir)
    store.commit(
        TableChange(
            DEFINITIONS,
            _extract_definitions(latest_rows.filter("source = 'schema'")),
            cleared=latest,
        ),
        TableChange(
            COSTS,
            _extract_cost_rows(latest_rows.filter("source = 'costs'")),
            cleared=latest,
        ),
        TableChange(
            UNREADABLE_ARCHIVES, archives.filter("error IS NOT NULL"), cleared=archives
        ),
    )
    definitions = store.read(DEFINITIONS).withColumn("source", F.lit("schema"))
    costs = (
        store.read(COSTS)
        .withColumn("source", F.lit("costs"))
        .withColumnRenamed("source_table", "table_name")
    )
    loaded_rows = definitions.unionByName(costs, allowMissingColumns=True)
    return loaded_rows.select(
        "collection_id", "packed_at", "source", "db", "table_name", "ddl", "cost_fields"
    )


def _extract_definitions(rows: DataFrame) -> DataFrame:
    """The answers to SHOW CREATE TABLE, whose second field is the definition of the table or view."""
    raw_names = (
        F.nullif(F.regexp_extract("statement", _SHOW_CREATE_TABLE, group), F.lit(""))
        for group in (1, 2)
    )
    db, table_name = (
        F.regexp_replace(name, r"\A`|`\z|`(`)", "$1") for name in raw_names
    )
    ddl_rows = rows.filter(F.col("statement").rlike(_SHOW_CREATE_TABLE))
    return ddl_rows.withColumns(
        {"db": db, "table_name": table_name, "ddl": F.get("fields", 1)["field_value"]}
    )


def _extract_cost_rows(rows: DataFrame) -> DataFrame:
    source_table = F.regexp_extract("statement", _COST_TABLE, 1)
    family = F.when(source_table.isin(*MYSQL_COST_TABLES), "mysql").otherwise("mariadb")
    return rows.withColumns(
        {
            "source_table": source_table,
            "cost_family": family,
            "cost_fields": F.col("fields"),
        }
    )
