"""Data quality reports on the events accepted and rejected during ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from clickweir.functions.times import local_date
from clickweir.operators.enrich import error_codes, is_good
from clickweir.sources.tables import (
    EVENT_POSITION_KEY,
    HUB_KEY,
    PARTITION,
    POSITION_KEY,
)


def reconcile_ingestion(validated_events: DataFrame) -> DataFrame:
    """Reconcile messages with accepted, rejected and duplicate event counts per hub and local date.

    Grouping sets aggregate by message and by event id in a single shuffle. Duplicates are counted as
    good events minus their distinct ids, which avoids sorting the rows of each id.
    """
    events = validated_events.select(
        *HUB_KEY,
        "partition_id",
        "message_offset",
        local_date("enqueued_time").alias("local_date"),
        when(is_good(), col("event_id")).alias("good_id"),
        is_good().alias("is_good"),
        expr("event_index >= 0 AS is_event"),
    )
    message_key = [*HUB_KEY, "partition_id", "message_offset"]
    event_key = [*HUB_KEY, "good_id"]
    counts = events.groupingSets([message_key, event_key], *message_key, "good_id").agg(
        F.min("local_date").alias("local_date"),
        count_if("is_event").alias("events"),
        count_if("is_good").alias("good"),
    )
    is_message = "message_offset IS NOT NULL"
    return counts.groupBy(*HUB_KEY, "local_date").agg(
        expr(f"count_if({is_message}) AS messages"),
        expr(f"count_if({is_message} AND events = 0) AS unreadable_messages"),
        expr(f"sum(if({is_message}, events, 0)) AS events"),
        expr(f"sum(if({is_message}, good, 0)) AS good_events"),
        expr(f"sum(if({is_message}, events - good, 0)) AS rejected_events"),
        expr(
            f"count_if({is_message} AND good > 0 AND good < events) AS mixed_messages"
        ),
        expr(f"sum(if({is_message}, good, 0)) - count(good_id) AS repeated_events"),
    )


def triage_errors(validated_events: DataFrame) -> DataFrame:
    """Summarize error frequency and affected devices by app, tracker version and error code."""
    build_key = ["app_id", "tracker_version"]
    # Also count every event under a null code to get the total for its app and tracker version.
    exploded_codes = (
        "explode(array_append(array_distinct(errors.code), NULL)) AS error_code"
    )
    counts = (
        validated_events.selectExpr(
            *build_key, "publisher", "enqueued_time", exploded_codes
        )
        .groupBy(*build_key, "error_code")
        .agg(
            count("*").alias("bad_events"),
            expr(
                "count(DISTINCT if(error_code IS NULL, NULL, publisher)) AS publishers"
            ),
            F.min("enqueued_time").alias("first_seen"),
            F.max("enqueued_time").alias("last_seen"),
        )
    )
    error_rate = col("bad_events") / F.max("bad_events").over(
        Window.partitionBy(build_key)
    )
    return counts.select(
        *build_key,
        "error_code",
        "bad_events",
        error_rate.alias("share"),
        "publishers",
        "first_seen",
        "last_seen",
    ).filter("error_code IS NOT NULL")


def summarize_stored_by_partition(
    events: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Summarize the stored events and dead letters for each log partition."""
    good_events = events.selectExpr(*POSITION_KEY, "true AS is_good")
    return (
        good_events.union(dead_letters.selectExpr(*POSITION_KEY, "false"))
        .groupBy(PARTITION)
        .agg(
            count_distinct("message_offset").alias("messages"),
            expr("count_if(is_good) AS good_events"),
            expr("count_if(NOT is_good) AS bad_events"),
            F.max("message_offset").alias("last_offset"),
        )
    )


def get_replay_outcomes(replayed: DataFrame, remaining: DataFrame) -> DataFrame:
    """Compare error codes before and after replay; dead letters not in ``remaining`` count as recovered."""
    before = replayed.select(
        *EVENT_POSITION_KEY, "event_id", error_codes().alias("codes_before")
    )
    after = remaining.select(*EVENT_POSITION_KEY, error_codes().alias("codes_after"))
    joined = before.join(after, EVENT_POSITION_KEY, "left")
    return joined.withColumn("recovered", isnull("codes_after")).fillna(
        {"codes_after": ""}
    )
