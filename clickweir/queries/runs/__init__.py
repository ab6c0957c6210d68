"""Queries for planning, running, recording and auditing loads."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickweir.functions.times import DAY, local_midnight
from clickweir.operators import config_audit, run_audit
from clickweir.queries.inputs import (
    AS_OF,
    load_validated_events,
    load_control_tables,
    load_settings,
    create_warehouse,
)
from clickweir.sources.scratch import checkpoint_eagerly, scratch_folder
from clickweir.sources.tables import read_table

# Retention period of the message log, counted back from the start of today.
LOG_RETENTION = 7 * DAY

_LEDGER_COLUMNS = [
    "config_id",
    "run_id",
    "environment_name",
    "start_run_timestamp",
    "end_run_timestamp",
    "target_table_name",
    "last_known_status",
    "final_records_processed",
    "create_timestamp",
    "update_timestamp",
]


def _read_requests(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return read_table(spark, folder, "run_requests").filter(col("kind") == kind)


def pending_run_windows(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return today's pending batch loads with their planned run ID, window and target."""
    control_tables = load_control_tables(spark, folder, now)
    return control_tables.next_runs(control_tables.pending_configs()).select(
        "config_id",
        "group_id",
        "environment_name",
        "target_table_name",
        "run_id",
        "window_start",
        "window_end",
    )


def next_pending_config(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the next config to load for each job group, or report that none is pending today."""
    return load_control_tables(spark, folder, now).next_pending()


def run_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-water mark and next run ID for each load."""
    return load_control_tables(spark, folder).high_water_marks()


def run_descriptors(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Resolve the run ID, window, connection, layout and target for each regular request."""
    return load_control_tables(spark, folder, now).describe_runs(
        _read_requests(spark, folder, "regular")
    )


def adhoc_config_lookup(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Preview the config, run ID, window and target of each ad hoc request, without starting a run."""
    return (
        load_control_tables(spark, folder, now)
        .plan_adhoc_runs(_read_requests(spark, folder, "adhoc"))
        .select(
            "request_id",
            "return_code",
            "config_id",
            "run_id",
            "window_start",
            "window_end",
            "target_table_name",
        )
    )


def runs_update_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the status requests to a copy of the ledger and return the full updated ledger."""
    ledger = create_warehouse(spark, folder).ledger
    ledger.update_status(_read_requests(spark, folder, "status"))
    return ledger.read().select(_LEDGER_COLUMNS)


def run_count_audit(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Reconcile the counts of recent successful runs against the log to detect missing or duplicate events."""
    control_tables = load_control_tables(spark, folder, now)
    return run_audit.recount_runs(
        control_tables,
        load_validated_events(spark, folder),
        local_midnight(now) - LOG_RETENTION,
    )


def config_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Find configs with a misspelled flag, a missing or ambiguous connection, or no usable target."""
    return config_audit.find_config_problems(load_control_tables(spark, folder))


def hub_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which hubs have messages but no active config, and which have an active config but no messages."""
    return config_audit.compute_hub_coverage(
        load_control_tables(spark, folder), read_table(spark, folder, "hub_messages")
    )


def interrupted_runs(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Find runs left open by a failure and report whether a later run recovered them."""
    return run_audit.interrupted_runs(read_table(spark, folder, "run_ledger"), now)


def run_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and overlaps in the time ranges covered by each load."""
    return run_audit.find_coverage_gaps(read_table(spark, folder, "run_ledger"))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each load's success rate, volume, duration and current number of consecutive failures."""
    return run_audit.run_health(read_table(spark, folder, "run_ledger"))
