"""Generate mysql client scripts that capture a JSON plan and an optimizer trace for every query shape.

Run a collection's script in an empty folder with `cat part-*.sql | mysql --force --comments`. It
writes one `<query_id>.txt` per shape, and the folder then serves as that collection's plan folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.functions.plan_text import PLAN_SUFFIX
from slowfleet.functions.statements import (
    quote_identifier,
    mask_literals,
    is_explainable,
)
from slowfleet.functions.text import strip_white_space
from slowfleet.jobs.log_digest import stage_records
from slowfleet.operators.events import SHAPE_KEYS, union_events_and_records
from slowfleet.operators.slow_log import in_log_order, scan_chunks
from slowfleet.plans.inputs import Fleet
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.running import with_row_number
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.publication import Publication
from slowfleet.sinks.text_files import to_file_records

SCRIPT_FILE = "capture_plans.sql"
# Raise the trace memory limit: MySQL 5.6 and 5.7 truncate traces at 16 KB by default.
PREAMBLE = "SET SESSION optimizer_trace = 'enabled=on', optimizer_trace_max_mem_size = 16777216;\n"
SHOW_TRACE = "SELECT TRACE FROM information_schema.OPTIMIZER_TRACE\\G\n"
SHOW_WARNINGS = "SHOW WARNINGS\\G\n"


def write_plan_capture_scripts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Write a plan capture script per supported collection and return the entries, which contain unmasked values.

    Statements come from the exported events and raw logs. If `log_dir` is set, its files replace the exported logs.
    """
    fleet = Fleet(spark, input_dir)
    if log_dir:
        records = in_log_order(stage_records(spark, log_dir))
    else:
        records = scan_chunks(fleet.table("slow_log_chunks"))
    output_dir = output_dir or new_scratch_path(spark, "plan-capture")
    return publish_capture_scripts(
        union_events_and_records(fleet.events, records), fleet.servers, output_dir
    )


def publish_capture_scripts(
    statements: DataFrame, servers: DataFrame, private_dir: str
) -> DataFrame:
    """Overwrite each collection's script with an entry for each shape's slowest statement, and return the entries."""
    publication = Publication(statements.sparkSession, private_dir, shared=False)
    slowest_per_shape = statements.groupBy(*SHAPE_KEYS).agg(
        F.expr(
            "min(struct(-query_time_us, source, sample_no, db, sql_text)) AS sample"
        ),
        F.bool_or(is_explainable(F.col("fingerprint"))).alias("explainable"),
    )
    statement = F.regexp_replace(
        strip_white_space(F.col("sample.sql_text")), r";\z", ""
    )
    server_flavours = servers.filter("supported").select("collection_id", "is_mariadb")
    samples = lookup_join(
        slowest_per_shape.filter("explainable"), server_flavours, ["collection_id"]
    ).select(
        *SHAPE_KEYS,
        "is_mariadb",
        *(f"sample.{name}" for name in ("source", "sample_no", "db")),
        F.concat("query_id", F.lit(PLAN_SUFFIX)).alias("plan_file"),
        statement.alias("statement"),
        F.concat(F.lit("EXPLAIN FORMAT=JSON "), statement).alias("explain_text"),
    )
    entries = materialize(
        with_row_number(samples, ["collection_id"], ["db", "query_id"], "position")
    )
    publication.publish(
        to_file_records(entries, SCRIPT_FILE, _format_entry(), F.col("position")),
        servers,
    )
    return entries.select(
        *SHAPE_KEYS,
        "position",
        "source",
        "sample_no",
        "db",
        "plan_file",
        "explain_text",
    )


def _format_entry() -> Column:
    """Build the script commands that capture one query shape's plan and trace.

    MariaDB reports the rewritten statement as a warning only after EXPLAIN EXTENDED, which MySQL 8.0 rejects.
    """
    explain_extended = _terminate_statement(
        F.concat(F.lit("EXPLAIN EXTENDED "), "statement")
    )
    return F.concat_ws(
        "",
        F.when(F.col("position") == 1, PREAMBLE),
        F.concat(F.lit("USE "), quote_identifier(F.col("db")), F.lit(";\n")),
        F.concat(F.lit("tee "), "plan_file", F.lit("\n")),
        _terminate_statement(F.col("explain_text")),
        F.lit(SHOW_WARNINGS + SHOW_TRACE),
        F.when(F.col("is_mariadb"), F.concat(explain_extended, F.lit(SHOW_WARNINGS))),
        F.lit("notee\n"),
    )


def _terminate_statement(statement: Column) -> Column:
    """Append the terminator on its own line so that it cannot become part of a trailing comment.

    An embedded second statement would be executed, and SQL truncated inside a string literal would
    consume the following entries. Such SQL is hex-encoded and sent to the server to prepare or reject.
    """
    masked_sql = F.regexp_replace(mask_literals(statement), "`[^`]*+`", "")
    prepared_sql = F.concat(
        F.lit("SET @statement = CONVERT(x'"),
        F.hex(statement),
        F.lit("' USING utf8mb4);\nPREPARE captured FROM @statement;\nEXECUTE captured"),
    )
    return F.concat(
        F.when(masked_sql.rlike(r"""[;'"`\\]|/\*"""), prepared_sql).otherwise(
            statement
        ),
        F.lit("\n\\G\n"),
    )
