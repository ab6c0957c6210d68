"""Queries that run each streaming job until it has processed all available input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickweir.operators.enrich import error_codes, with_visit_columns
from clickweir.operators.merges import extract_device_values
from clickweir.queries.ingestion import EVENT_OVERVIEW_COLUMNS
from clickweir.queries.inputs import AS_OF, load_settings, create_warehouse, registry
from clickweir.sources.catalog import create_unique_database
from clickweir.sources.message_log import filter_by_subscriptions
from clickweir.sources.scratch import scratch_folder
from clickweir.sources.tables import (
    EVENT_POSITION_KEY,
    HUB_KEY,
    POSITION_KEY,
    stream_table,
)
from clickweir.streaming import activity, hub_watch
from clickweir.streaming.configured import StreamJob
from clickweir.streaming.ingest import (
    Ingestion,
    start_archiving,
    start_deduplicated_ingest,
    start_ingest,
)
from clickweir.streaming.status import StreamMonitor, start_progress_history


def _stream_messages(
    spark: SparkSession, folder: str, to_parse: bool = True
) -> DataFrame:
    return stream_table(spark, folder, "hub_messages", spread=to_parse)


def _stream_events(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "landed_events")


def stream_job_run(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Run every configured stream into its target and return the final status of each run."""
    settings = load_settings(spark, folder)
    warehouse = create_warehouse(spark, folder)
    job = StreamJob(
        settings,
        warehouse,
        "streams",
        open_log=lambda subscriptions: filter_by_subscriptions(
            _stream_messages(spark, folder), subscriptions
        ),
        clock=lambda: now,
    )
    return job.run_all(settings.configs.filter("run_mode = 'stream'"))


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message log, deduplicating events resent by clients."""
    output_path = scratch_folder(spark, "distinct-events")
    stream = start_deduplicated_ingest(
        _stream_messages(spark, folder), registry(spark, folder), output_path
    )
    return stream.result().select(
        *HUB_KEY,
        "event_id",
        "partition_id",
        "message_offset",
        "event_index",
        "collector_tstamp",
        "device_created_tstamp",
        "user_id",
    )


def progress_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a status table with one row per batch from sampled progress reports, and read it from the catalog."""
    reports_df = stream_table(spark, folder, "progress_reports", spread=True)
    output_path = scratch_folder(spark, "status")
    table_name = f"{create_unique_database(spark, output_path)}.stream_status"
    start_progress_history(reports_df, output_path, table_name).query.awaitTermination()
    return spark.table(table_name).drop(
        "report_id", "durations_ms", "sources", "offsets"
    )


def stream_hub_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hub's message and byte rates over 15-minute sliding windows for capacity planning."""
    messages_df = _stream_messages(spark, folder, to_parse=False)
    return hub_watch.start_throughput(
        messages_df, scratch_folder(spark, "throughput")
    ).result()


def stream_bad_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours in which more than 10% of a hub's events were rejected."""
    output_path = scratch_folder(spark, "alerts")
    return hub_watch.start_bad_rate_alerts(
        _stream_messages(spark, folder), registry(spark, folder), output_path
    ).result()


def stream_silent_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which a partition was idle for more than three hours."""
    messages_df = _stream_messages(spark, folder, to_parse=False)
    return hub_watch.start_silence_watch(
        messages_df, scratch_folder(spark, "silences")
    ).result()


def stream_page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count screen transitions directly from the raw message stream."""
    output_path = scratch_folder(spark, "page-flow")
    return activity.start_page_flow(
        _stream_messages(spark, folder), registry(spark, folder), output_path
    ).result()


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each device's events with a 30-minute inactivity gap, ignoring client-reported sessions."""
    return activity.start_visits(
        _stream_events(spark, folder), scratch_folder(spark, "visits")
    ).result()


def stream_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each submitted payment to its result, or mark it as unanswered."""
    output_path = scratch_folder(spark, "payments")
    return activity.start_payment_match(
        _stream_events(spark, folder), output_path
    ).result()


def stream_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per device with its latest user, screen and tracker version."""
    stream = activity.start_device_state(
        _stream_events(spark, folder), scratch_folder(spark, "devices")
    )
    return extract_device_values(stream.result())
