"""Jobs for importing and exporting events as line-delimited text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clickweir.operators.exports import (
    LEGACY_FIELDS,
    from_tsv,
    scrub_nulls,
    to_json_lines,
    to_tsv,
)
from clickweir.sources.scratch import materialize, scratch_folder
from clickweir.sources.storage import stored, write_and_read_lines
from clickweir.sources.tables import read_table

# The current export replaces the legacy format's two trailing JSON fields with `screen_name`.
TSV_FIELDS = [*list(LEGACY_FIELDS)[:-2], "screen_name"]


def events_to_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the event table as TSV lines and read them back."""
    events = read_table(spark, folder, "landed_events", spread=True)
    return write_and_read_lines(
        to_tsv(events, TSV_FIELDS), scratch_folder(spark, "tsv-export")
    )


def events_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the event table as JSON lines and read them back."""
    events = read_table(spark, folder, "landed_events", spread=True)
    lines = write_and_read_lines(
        to_json_lines(events), scratch_folder(spark, "json-export")
    )
    return lines.selectExpr(
        "get_json_object(line, '$.event_id') AS event_id", "line AS json_line"
    )


def events_from_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Load legacy TSV events into a typed table, quarantine invalid lines and return both sets."""
    output_folder = scratch_folder(spark, "tsv-import")
    parsed_df = from_tsv(read_table(spark, folder, "event_lines", spread=True))
    parsed_df = materialize(
        parsed_df.withColumn("line", expr("if(errors = '', NULL, line)"))
    )
    valid_df = stored(
        parsed_df.filter("errors = ''").drop("line", "errors"),
        f"{output_folder}/events",
    )
    rejected_df = stored(
        parsed_df.filter("errors != ''").select("line_id", "line", "errors"),
        f"{output_folder}/rejected",
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).selectExpr(
        "line_id",
        "coalesce(errors, '') AS errors",
        "collector_tstamp",
        "event",
        "event_id",
        "app_id",
        "user_id",
        "device_created_tstamp",
        "se_label",
        "se_value",
        "session_index",
        "unstruct_event",
    )


def null_scrub(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the legacy null cleanup to event lines and count the changes."""
    return scrub_nulls(read_table(spark, folder, "event_lines", spread=True)).drop(
        "line"
    )
