"""Parse streaming progress reports and derive offsets and health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline_outer, max_by, struct

from clickweir.functions.json_values import (
    as_integer_sql,
    as_number_sql,
    as_object_sql,
    as_string_sql,
    parse_json_sql,
)
from clickweir.functions.sql_text import let_sql, matches_sql, struct_sql
from clickweir.functions.times import HOUR, parse_iso_time_sql, bucket_start
from clickweir.operators.hot_keys import SlicedOrder, exact_percentile
from clickweir.operators.projection import to_select_exprs, with_computed_once
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.tables import PARTITION

BATCH_KEY = ["stream_id", "stream_run_id", "batch_id"]

_REPORT_TYPE = """struct<
    id: variant, runId: variant, batchId: variant, name: variant, timestamp: variant,
    numInputRows: variant, inputRowsPerSecond: variant, processedRowsPerSecond: variant,
    durationMs: map<string, variant>, sink: struct<description: variant>,
    sources: array<struct<description: variant, startOffset: variant, endOffset: variant,
                          numInputRows: variant>>>"""


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse progress reports into typed columns; missing or wrongly typed fields become null.

    Reports without a stream id, run id, batch id or valid timestamp are dropped. ``offsets`` has
    one entry per source and log partition, and ``sources`` retains each source's raw offsets.
    """
    source_fields = {
        "description": as_string_sql("s.description"),
        "start_offset": "to_json(s.startOffset)",
        "end_offset": "to_json(s.endOffset)",
        "input_rows": as_integer_sql("s.numInputRows"),
    }
    columns = {
        "stream_id": as_string_sql("sent.id"),
        "stream_run_id": as_string_sql("sent.runId"),
        "batch_id": as_integer_sql("sent.batchId"),
        "stream_name": as_string_sql("sent.name"),
        "trigger_time": let_sql(
            "t", as_string_sql("sent.timestamp"), parse_iso_time_sql("t")
        ),
        "input_rows": as_integer_sql("sent.numInputRows"),
        "input_rate": as_number_sql("sent.inputRowsPerSecond"),
        "processed_rate": as_number_sql("sent.processedRowsPerSecond"),
        "add_batch_ms": as_integer_sql("sent.durationMs['addBatch']"),
        "trigger_ms": as_integer_sql("sent.durationMs['triggerExecution']"),
        "durations_ms": f"transform_values(sent.durationMs, (step, ms) -> {as_integer_sql('ms')})",
        "sink_description": as_string_sql("sent.sink.description"),
        "sources": f"transform(sent.sources, s -> {struct_sql(source_fields)})",
        "offsets": f"flatten(array_compact(transform(sent.sources, s -> {_offsets_sql('s')})))",
    }
    parsed = with_computed_once(
        reports, sent=expr(parse_json_sql("report", _REPORT_TYPE))
    )
    offsets_advanced = """aggregate(transform(offsets, o -> try_subtract(o.end_offset, o.start_offset)),
                            bigint(NULL), (sum, step) -> coalesce(sum + step, sum, step))"""
    return (
        parsed.selectExpr("report_id", *to_select_exprs(columns))
        .dropna(subset=[*BATCH_KEY, "trigger_time"])
        .withColumn("offsets_advanced", expr(offsets_advanced))
    )


def _offsets_sql(source: str) -> str:
    """Build SQL for a source's per-partition offsets; start offsets are not always nested by hub."""
    start_offsets = as_object_sql(f"{source}.startOffset")
    hub_start_offsets = (
        f"coalesce({as_object_sql(f'{start_offsets}[hub.key]')}, {start_offsets})"
    )
    entry_fields = {
        "event_namespace": as_string_sql(f"{source}.description"),
        "event_hub": "hub.key",
        "partition_id": f"if({matches_sql('p.key', '-?[0-9]+')}, try_cast(p.key AS bigint), NULL)",
        "start_offset": as_integer_sql(f"{hub_start_offsets}[p.key]"),
        "end_offset": as_integer_sql("p.value"),
    }
    hub_entries = f"transform(map_entries({as_object_sql('hub.value')}), p -> {struct_sql(entry_fields)})"
    hubs = f"map_entries({as_object_sql(f'{source}.endOffset')})"
    entries = f"flatten(array_compact(transform({hubs}, hub -> {hub_entries})))"
    return f"filter({entries}, o -> o.partition_id IS NOT NULL AND o.end_offset IS NOT NULL)"


def one_per_batch(parsed: DataFrame) -> DataFrame:
    """Deduplicate reports by batch, preferring the most input rows and then the lowest report id.

    Duplicates occur because idle progress reports reuse a batch id.
    """
    preferred_report = max_by(struct("*"), expr("struct(input_rows, ~report_id)"))
    return (
        parsed.groupBy(BATCH_KEY).agg(preferred_report.alias("best")).select("best.*")
    )


def get_end_offsets(parsed: DataFrame, *keys: str) -> DataFrame:
    """Return the maximum end offset per ``keys`` and partition as ``next_sequence_number``."""
    offsets = parsed.select(*keys, inline_outer("offsets")).filter(
        "end_offset IS NOT NULL"
    )
    return offsets.groupBy(*keys, *PARTITION).agg(
        F.max("end_offset").alias("next_sequence_number")
    )


def get_stream_positions(parsed: DataFrame) -> DataFrame:
    """Return each stream's read position per partition, from its latest report that has offsets."""
    recency = expr("if(array_size(offsets) > 0, struct(trigger_time, report_id), NULL)")
    latest = parsed.groupBy("stream_id").agg(
        max_by("offsets", recency).alias("offsets")
    )
    return get_end_offsets(latest, "stream_id")


def compute_hourly_health(batches: DataFrame) -> DataFrame:
    """Compute hourly throughput, p95 batch duration, restarts and unsampled batches per stream."""
    group_keys = ["stream_id", "hour_start"]
    batch_metrics = batches.select(
        *BATCH_KEY,
        "trigger_time",
        "trigger_ms",
        expr("coalesce(input_rows, 0) AS input_rows"),
        bucket_start("trigger_time", HOUR).alias("hour_start"),
    )
    batch_metrics = checkpoint_eagerly(batch_metrics)
    order = SlicedOrder.balanced(
        batch_metrics, ["stream_id"], ["trigger_time", "batch_id", "stream_run_id"]
    )
    totals = (
        order.with_neighbours(
            batch_metrics, struct("stream_run_id", "batch_id"), before=-1
        )
        .groupBy(group_keys)
        .agg(
            expr("count(*) AS batches"),
            expr("sum(input_rows) AS input_rows"),
            expr("sum(input_rows) FILTER (WHERE trigger_ms IS NOT NULL) AS timed_rows"),
            expr("sum(trigger_ms) AS total_ms"),
            expr("count_if(stream_run_id != before.stream_run_id) AS restarts"),
            expr(
                "sum(greatest(batch_id - before.batch_id - 1, 0)) AS unsampled_batches"
            ),
        )
    )
    p95_durations = exact_percentile(
        batch_metrics, group_keys, "trigger_ms", 95, "p95_trigger_ms"
    )
    return totals.join(p95_durations, group_keys, "left").selectExpr(
        *group_keys,
        "batches",
        "input_rows",
        "p95_trigger_ms",
        "try_divide(1000D * timed_rows, total_ms) AS rows_per_second",
        "restarts",
        "unsampled_batches",
    )
