"""Renderers for the files in a review package. Each function converts a result DataFrame into file records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.formats import csv_record, json_line, text_line
from slowfleet.operators.digest import ANONYMOUS_DIGEST_COLUMNS
from slowfleet.sinks.text_files import to_file_records

REPORT_SUFFIX = ".csv"
DIGEST_FILE = "query_digest.json"
COMMANDS_FILE = "sql_commands.sql"
TABLE_LIST_FILE = "table_list.txt"
DEFINITIONS_FILE = "schema_info.json"
COSTS_FILE = "costs.json"
NO_COSTS_FILE = "no_costs.txt"
PLANS_FOLDER = "plans"


def render_report_files(reports: DataFrame) -> DataFrame:
    """Render one headerless CSV file per report, with rows ordered by `position`."""
    record = text_line(csv_record(F.col("name"), F.col("value")))
    return to_file_records(
        reports,
        F.concat("report", F.lit(REPORT_SUFFIX)),
        record,
        F.col("position"),
        in_parts=False,
    )


def render_digest_file(digest: DataFrame) -> DataFrame:
    """Render the digest as JSON Lines, most expensive query shape first.

    Only allowlisted columns are included, so query samples cannot leak into the output.
    """
    return to_file_records(
        digest, DIGEST_FILE, json_line(*ANONYMOUS_DIGEST_COLUMNS), F.col("time_rank")
    )


def render_script_files(script: DataFrame) -> DataFrame:
    """Render the schema script and its table list, both ordered by line number."""
    content_by_file = F.create_map(
        F.lit(COMMANDS_FILE), "command_text", F.lit(TABLE_LIST_FILE), "table_entry"
    )
    lines = script.select(
        "collection_id", "line_no", F.explode(content_by_file)
    ).filter("value IS NOT NULL")
    return to_file_records(
        lines, F.col("key"), text_line(F.col("value")), F.col("line_no")
    )


def render_definitions_file(tables: DataFrame) -> DataFrame:
    """Render the table definitions with status `found` as JSON Lines."""
    return to_file_records(
        tables.filter("status = 'found'"),
        DEFINITIONS_FILE,
        json_line("db", "table_name", "ddl"),
    )


def render_costs_file(costs: DataFrame) -> DataFrame:
    """Render the cost rows as JSON Lines, or a message explaining why a collection has none."""
    has_costs = F.col("source_table").isNotNull()
    no_costs_message = F.when(
        F.col("cost_family") == "unsupported",
        "This server version has no cost tables.\n",
    ).otherwise("No cost rows were collected.\n")
    return to_file_records(
        costs,
        F.when(has_costs, COSTS_FILE).otherwise(NO_COSTS_FILE),
        F.when(
            has_costs, json_line("cost_family", "source_table", "cost_fields")
        ).otherwise(no_costs_message),
        in_parts=has_costs,
    )


def render_masked_plan_files(masked_plans: DataFrame) -> DataFrame:
    """Render each masked plan as a separate file, named by its `file_name`."""
    return to_file_records(
        masked_plans,
        F.col("file_name"),
        F.col("masked_text"),
        subfolder=PLANS_FOLDER,
        in_parts=False,
    )
