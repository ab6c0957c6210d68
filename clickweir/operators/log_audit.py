"""Reading and auditing the message log by position, without parsing bodies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
)

from clickweir.operators.hot_keys import SlicedOrder, Total, with_group_totals
from clickweir.sources.scratch import checkpoint_eagerly, materialize
from clickweir.sources.tables import HUB_KEY, PARTITION

FROM_START = -1

_SEQUENCE_SLICE_BITS = 16


def body_bytes() -> Column:
    """Return the message body size in bytes, or 0 if the body is null."""
    return expr("bigint(coalesce(octet_length(body), 0))")


def _sequence_slice() -> Column:
    return shiftright("sequence_number", _SEQUENCE_SLICE_BITS)


def _sequence_order() -> SlicedOrder:
    return SlicedOrder(PARTITION, ["sequence_number"], _sequence_slice())


def as_text_messages(messages: DataFrame) -> DataFrame:
    """Replace the enqueued time and body with ``enqueued_seconds`` and ``body_text`` (null if invalid UTF-8)."""
    return messages.selectExpr(
        "* EXCEPT (enqueued_time, body)",
        "unix_seconds(enqueued_time) AS enqueued_seconds",
        "try_validate_utf8(cast(body AS string)) AS body_text",
    )


def filter_from_positions(
    messages: DataFrame, positions: DataFrame, otherwise: int | None = FROM_START
) -> DataFrame:
    """Return messages at or after each partition's ``next_sequence_number``, added as ``start_position``.

    Partitions without a position are read from ``otherwise``, or skipped if it is None. A first pass finds
    the required log slices without reading bodies. Their earliest enqueued time bounds the scan, and the
    slice is part of the join key, so a busy partition does not become a hot key.
    """
    keys = [*PARTITION, "slice"]
    sliced = messages.withColumn("slice", _sequence_slice())
    slices = sliced.groupBy(keys).agg(
        F.max("sequence_number").alias("last"), F.min("enqueued_time").alias("since")
    )
    start = coalesce("next_sequence_number", lit(otherwise)).alias("start_position")
    slices = slices.join(positions, PARTITION, "left").select(
        *keys, "last", "since", start
    )
    slices_to_read = materialize(slices.filter("last >= start_position"))
    min_ts, min_seq = slices_to_read.select(
        unix_micros(F.min("since")), F.min("start_position")
    ).first()
    in_range = (col("enqueued_time") >= timestamp_micros(lit(min_ts or 0))) & (
        col("sequence_number") >= min_seq
    )
    filtered = (
        sliced.filter(in_range)
        .join(slices_to_read, keys)
        .filter("sequence_number >= start_position")
    )
    return filtered.select(*messages.columns, "start_position")


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each partition's size, first and last position, and share of its hub's messages."""
    partitions = messages.groupBy(PARTITION).agg(
        count("*").alias("messages"),
        F.sum(body_bytes()).alias("body_bytes"),
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        max_by("sequence_number", "message_offset").alias("last_sequence_number"),
        max_by("enqueued_time", "message_offset").alias("last_enqueued_time"),
    )
    hub_total = F.sum("messages").over(Window.partitionBy(HUB_KEY))
    return partitions.withColumn("hub_share", col("messages") / hub_total)


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in each partition's sequence numbers, with the enqueued times before and after each gap."""
    by_sequence = messages.groupBy(*PARTITION, "sequence_number").agg(
        min_by("enqueued_time", "message_offset").alias("first_time"),
        max_by("enqueued_time", "message_offset").alias("last_time"),
    )
    paired = _sequence_order().with_neighbours(
        by_sequence, struct("sequence_number", "first_time"), after=1
    )
    return paired.filter("after.sequence_number - 1 > sequence_number").selectExpr(
        *PARTITION,
        "sequence_number + 1 AS first_missing",
        "after.sequence_number - 1 AS last_missing",
        "after.sequence_number - sequence_number - 1 AS missing_messages",
        "last_time AS before_time",
        "after.first_time AS after_time",
    )


def compute_consumer_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the message count, bytes and oldest enqueued time at or after each consumer's position.

    Positions are unioned with the messages and their backlog is read from a reverse running total, so
    each message is counted once regardless of how many streams consume its partition.
    """
    positions = materialize(positions)
    min_positions = positions.groupBy(PARTITION).agg(
        F.min("next_sequence_number").alias("next_sequence_number")
    )
    unconsumed = filter_from_positions(messages, min_positions, otherwise=None)
    position_markers = positions.dropna(subset=PARTITION).selectExpr(
        *PARTITION, "next_sequence_number AS sequence_number", "true AS is_position"
    )
    by_sequence = (
        unconsumed.select(
            *PARTITION, "sequence_number", "enqueued_time", body_bytes().alias("bytes")
        )
        .unionByName(position_markers, allowMissingColumns=True)
        .groupBy(*PARTITION, "sequence_number")
        .agg(
            count("bytes").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.min("enqueued_time").alias("enqueued_time"),
            F.max("is_position").alias("is_position"),
        )
    )
    backlog_totals = {
        "backlog_messages": Total.sum("messages"),
        "backlog_bytes": Total.sum("bytes"),
        "oldest_waiting": Total.min("enqueued_time"),
    }
    backlogs = (
        _sequence_order()
        .with_running(checkpoint_eagerly(by_sequence), from_here=backlog_totals)
        .filter("is_position")
        .selectExpr(
            *PARTITION, "sequence_number AS next_sequence_number", *backlog_totals
        )
    )
    return (
        positions.join(backlogs, [*PARTITION, "next_sequence_number"], "left")
        .select(*positions.columns, *backlog_totals)
        .fillna(0, ["backlog_messages", "backlog_bytes"])
    )


def find_heavy_publishers(messages: DataFrame, min_percent: float = 2) -> DataFrame:
    """Find publishers that send at least ``min_percent`` of their hub's messages with a known publisher.

    Partial aggregation before the shuffle makes exact counts affordable.
    """
    counts = messages.dropna(subset="publisher").groupBy(*HUB_KEY, "publisher").count()
    counts_with_totals = with_group_totals(
        counts, HUB_KEY, ["publisher"], hub_total=Total.sum("count")
    )
    heavy_hitters = counts_with_totals.filter(
        col("count") * 100 >= col("hub_total") * min_percent
    )
    return heavy_hitters.selectExpr(
        *HUB_KEY, "publisher", "hub_total", "count AS estimated_messages"
    )
