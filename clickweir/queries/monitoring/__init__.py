"""Monitoring jobs for the message log and the streams that consume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from clickweir.models.capacity import fit_batch_costs
from clickweir.operators import log_audit, progress
from clickweir.sources.tables import POSITION_KEY, read_table


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hub_messages")


def _read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return progress.parse_reports(
        read_table(spark, folder, "progress_reports", spread=True)
    )


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    report_columns = [
        "report_id",
        "trigger_time",
        "input_rows",
        "add_batch_ms",
        "trigger_ms",
    ]
    return progress.one_per_batch(
        _read_reports(spark, folder).select(*progress.BATCH_KEY, *report_columns)
    )


def message_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each partition's messages as text, starting from the highest offset committed by any stream."""
    end_offsets = progress.get_end_offsets(_read_reports(spark, folder))
    unread_messages = log_audit.as_text_messages(
        log_audit.filter_from_positions(_read_messages(spark, folder), end_offsets)
    )
    return unread_messages.select(
        *POSITION_KEY,
        "start_position",
        "sequence_number",
        "enqueued_seconds",
        "body_text"
    )


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partition's size, latest offset and share of its hub's traffic."""
    return log_audit.summarize_partitions(_read_messages(spark, folder))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect lost messages from gaps in each partition's sequence numbers."""
    return log_audit.sequence_gaps(_read_messages(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute consumer lag per stream and partition, in messages, bytes and time."""
    positions = progress.get_stream_positions(_read_reports(spark, folder))
    return log_audit.compute_consumer_lag(_read_messages(spark, folder), positions)


def approx_heavy_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that send at least 2% of a hub's messages."""
    return log_audit.find_heavy_publishers(_read_messages(spark, folder))


def progress_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the batch's offset range per log partition from each valid progress report."""
    return _read_reports(spark, folder).select(
        "report_id", "stream_id", "trigger_time", inline("offsets")
    )


def stream_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each stream's hourly throughput, batch durations, restarts and unsampled batches."""
    return progress.compute_hourly_health(_read_batches(spark, folder))


def batch_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stream's fixed per-batch overhead and per-row cost for cluster sizing."""
    return fit_batch_costs(_read_batches(spark, folder))
