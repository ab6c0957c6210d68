"""Streaming health metrics for the message log.

No message is dropped as late. Only the throughput query uses Spark's state store, and its state grows with the
number of hubs and windows, not with message volume. If its ``max_lateness`` watermark is set, such as ``"7 days"``,
older windows are evicted from the state and their rows in the table are no longer updated.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lead,
    least,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    window,
)

from clickweir.functions.times import HOUR, micros, time_bucket
from clickweir.operators.enrich import (
    ERROR_CODES,
    validate_messages,
    is_good,
    select_schemas_for_messages,
)
from clickweir.operators.log_audit import body_bytes
from clickweir.sources.registry import Registry
from clickweir.sources.scratch import materialize
from clickweir.sources.storage import create_empty_df
from clickweir.sources.tables import HUB_KEY, PARTITION
from clickweir.streaming.runner import (
    StreamHistory,
    LiveTable,
    start_foreach_batch,
    start_upserting,
    create_result_table,
)

# Gap bounds are epoch microseconds. This sentinel marks an unbounded end or, negated, an unbounded start.
_UNBOUNDED_MICROS = 2**61
_GAP_KEY = [*PARTITION, "until"]
_GAP_SCHEMA = "event_namespace string, event_hub string, partition_id bigint, since bigint, until bigint"


def start_throughput(
    messages: DataFrame,
    folder: str,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    max_lateness: str | None = None,
    interval: str | None = None,
) -> LiveTable:
    """Start a query that aggregates messages, bytes and active partitions per hub over sliding windows."""
    if max_lateness:
        messages = messages.withWatermark("enqueued_time", max_lateness)
    window_metrics = messages.groupBy(
        *HUB_KEY, window("enqueued_time", length, slide)
    ).agg(
        count("*").alias("messages"),
        F.sum(body_bytes()).alias("body_bytes"),
        F.max(body_bytes()).alias("largest_body"),
        size(collect_set("partition_id")).cast("bigint").alias("active_partitions"),
    )
    throughput = window_metrics.withColumn(
        "window", col("window.start")
    ).withColumnRenamed("window", "window_start")
    return start_upserting(throughput, [*HUB_KEY, "window_start"], folder, interval)


def start_bad_rate_alerts(
    messages: DataFrame,
    registry: Registry,
    folder: str,
    min_events: int = 20,
    max_bad_percent: float = 10,
    interval: str | None = None,
) -> LiveTable:
    """Start a query that alerts when a hub's hourly bad event rate exceeds ``max_bad_percent``.

    Each micro-batch stores its counts by hub and hour, then re-evaluates the affected hours. An alert includes the
    most frequent error code and is deleted if later messages bring the hour's rate back within the threshold.
    """
    empty_counts = _count_events_by_hour(
        create_empty_df(messages.sparkSession, messages.schema), registry={}
    )
    history = StreamHistory(empty_counts, folder)
    table = create_result_table(
        _compute_bad_event_rates(empty_counts), [*HUB_KEY, "hour_start"], folder
    )
    is_alert = expr(
        f"events >= {min_events} AND bad_events * 100 > events * {max_bad_percent}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts, previous_counts = history.record(
            _count_events_by_hour(batch_df, registry), batch_id
        )
        recent_counts = previous_counts.filter(
            col("hour") >= new_counts.select(F.min("hour")).first()[0]
        )
        affected_counts = recent_counts.join(
            new_counts.select("hour").distinct(), "hour", "left_semi"
        )
        table.upsert(
            _compute_bad_event_rates(affected_counts.unionByName(new_counts)),
            batch_id,
            deleted=~is_alert,
        )

    return LiveTable(
        start_foreach_batch(messages, process_batch, folder, interval), table
    )


def _count_events_by_hour(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count total events, bad events and events with each error code, grouped by hub and ``hour``."""
    events = validate_messages(
        messages.dropna(subset="enqueued_time"),
        select_schemas_for_messages(messages, registry),
    )
    return events.groupBy(
        *HUB_KEY, time_bucket("enqueued_time", HOUR).alias("hour")
    ).agg(
        count("*").alias("events"),
        count_if(~is_good()).alias("bad_events"),
        *(
            count_if(array_contains("errors.code", code)).alias(code)
            for code in ERROR_CODES
        ),
    )


def _compute_bad_event_rates(counts: DataFrame) -> DataFrame:
    rank_structs = ", ".join(
        f"struct(-sum({code}) AS rank, '{code}' AS code)" for code in ERROR_CODES
    )
    return counts.groupBy(
        *HUB_KEY, timestamp_micros(col("hour") * micros(HOUR)).alias("hour_start")
    ).agg(
        F.sum("events").alias("events"),
        F.sum("bad_events").alias("bad_events"),
        (F.sum("bad_events") / F.sum("events")).alias("bad_share"),
        expr(f"least({rank_structs}).code AS top_error"),
    )


def start_silence_watch(
    messages: DataFrame,
    folder: str,
    limit: timedelta = 3 * HOUR,
    interval: str | None = None,
) -> LiveTable:
    """Start a query that detects gaps longer than ``limit`` in which a partition received no messages.

    A gap stays open, with a null ``resumed_at``, while the partition is idle and the rest of the log
    advances. The gap table is the job's only state: each partition starts with a single unbounded gap,
    and each micro-batch splits the gaps that contain its messages.
    """
    table = create_result_table(
        create_empty_df(messages.sparkSession, _GAP_SCHEMA), _GAP_KEY, folder
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A gap longer than the limit cannot fit in one bucket, so only each bucket's min and max timestamps matter.
        enqueued_micros = unix_micros("enqueued_time")
        buckets = batch_df.groupBy(
            *PARTITION, time_bucket("enqueued_time", limit).alias("slot")
        )
        buckets = materialize(
            buckets.agg(
                F.min(enqueued_micros).alias("first"),
                F.max(enqueued_micros).alias("last"),
            )
        )
        stored_gaps = table.read(
            col("until") > buckets.select(F.min("first")).first()[0]
        )
        new_partitions = (
            buckets.select(PARTITION)
            .distinct()
            .join(stored_gaps, PARTITION, "left_anti")
        )
        gaps = stored_gaps.unionByName(
            new_partitions.withColumns(
                {"since": lit(-_UNBOUNDED_MICROS), "until": lit(_UNBOUNDED_MICROS)}
            )
        )
        is_short = col("until") - col("since") <= micros(limit)
        updated_gaps = _split_gaps(gaps, buckets).filter(col("is_last") | ~is_short)
        table.upsert(updated_gaps, batch_id, deleted=is_short)

    return LiveTable(
        start_foreach_batch(messages, process_batch, folder, interval),
        table,
        partial(_find_long_gaps, limit=limit),
    )


def _split_gaps(silences: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split gaps around the time buckets they overlap: one interval before each bucket and one after the last."""
    overlaps = silences.join(buckets, PARTITION).filter(
        "first < until AND last > since"
    )
    gap_window = Window.partitionBy(_GAP_KEY).orderBy("slot")
    adjacent_bounds = {
        "before": lag("last").over(gap_window),
        "after": lead("first").over(gap_window),
    }
    intervals_expr = "stack(2, coalesce(before, since), first, false, last, until, true) AS (start, end, is_last)"
    return (
        overlaps.withColumns(adjacent_bounds)
        .selectExpr(*PARTITION, "after", intervals_expr)
        .filter("NOT is_last OR after IS NULL")
        .selectExpr(*PARTITION, "start AS since", "end AS until", "is_last")
    )


def _find_long_gaps(silences: DataFrame, limit: timedelta) -> DataFrame:
    effective_end = least("until", silences.select(F.max("since")).scalar())
    return (
        silences.withColumn("micros", effective_end - col("since"))
        .filter((col("since") > -_UNBOUNDED_MICROS) & (col("micros") > micros(limit)))
        .selectExpr(
            *PARTITION,
            "timestamp_micros(since) AS silent_since",
            f"timestamp_micros(nullif(until, {_UNBOUNDED_MICROS})) AS resumed_at",
            "micros DIV 1000000 AS silent_seconds",
        )
    )
