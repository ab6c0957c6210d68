"""Reports on client-side sessions, and sessionization into visits by collector timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lag, lit, when

from clickweir.analytics.views import VIEW_ORDER
from clickweir.functions.text import is_non_blank
from clickweir.functions.times import micros, micros_between, time_bucket
from clickweir.operators.graphs import find_roots
from clickweir.operators.hot_keys import Total, with_group_totals, salted_join
from clickweir.sources.scratch import checkpoint_eagerly

VISIT_TIMEOUT = timedelta(minutes=30)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, counts, entry and exit screens, latest user and amount paid."""
    session_events = events.filter("session_id IS NOT NULL")
    is_view_sql = " AND ".join(f"{name} IS NOT NULL" for name in VIEW_ORDER)
    view_sql = f"if({is_view_sql}, struct({', '.join(VIEW_ORDER)}), NULL)"
    distinct_events = session_events.groupBy("session_id", *VIEW_ORDER).agg(
        F.min("collector_tstamp").alias("arrived_at"),
        expr("max(nullif(user_id, '')) AS user_id"),
    )
    latest_user_sql = (
        "max(if(user_id IS NULL, NULL, struct(device_created_tstamp, user_id))).user_id"
    )
    sessions = distinct_events.groupBy("session_id").agg(
        count_distinct("event_id").alias("events"),
        F.min("device_created_tstamp").alias("started_at"),
        F.max("device_created_tstamp").alias("ended_at"),
        F.min("arrived_at").alias("arrived_at"),
        expr(f"count_if({is_view_sql}) AS views"),
        expr(f"min({view_sql}).screen_name AS entry_screen"),
        expr(f"max({view_sql}).screen_name AS exit_screen"),
        expr(f"{latest_user_sql} AS user_id"),
    )
    payments = (
        session_events.filter("se_action = 'pay_result' AND se_label = 'ok'")
        .select("session_id", "se_property", "se_value")
        .distinct()
        .groupBy("session_id")
        .agg(F.sum("se_value").alias("paid_amount"))
    )
    paid_amount = coalesce("paid_amount", lit(0.0))
    return sessions.join(payments, "session_id", "left").withColumn(
        "paid_amount", paid_amount
    )


def session_chains(events: DataFrame) -> DataFrame:
    """Resolve each session's root session by following ``previous_session_id`` links.

    A session with only blank, dangling or self-referencing links is a root. Sessions that lead
    into a cycle have a null root, depth and chain size.
    """
    links = events.filter(is_non_blank("session_id")).select(
        "session_id", "previous_session_id"
    )
    links = checkpoint_eagerly(links.distinct())
    sessions = checkpoint_eagerly(links.select("session_id").distinct())
    known_sessions = sessions.selectExpr(
        "session_id AS previous_session_id", "true AS is_known"
    )
    candidate_links = links.filter("previous_session_id NOT IN (session_id, '')")
    valid_links = salted_join(
        candidate_links, known_sessions, "previous_session_id", salt_by="session_id"
    ).filter("is_known")
    parents = checkpoint_eagerly(
        sessions.unionByName(valid_links, allowMissingColumns=True)
        .groupBy(col("session_id").alias("node"))
        .agg(F.min("previous_session_id").alias("parent"))
    )
    chains = with_group_totals(
        find_roots(parents), ["root"], ["node"], size=Total.count()
    )
    return parents.join(chains, "node", "left").selectExpr(
        "node AS session_id",
        "parent AS parent_session_id",
        "root AS root_session_id",
        "depth",
        "size AS chain_sessions",
    )


def sessionize_visits(
    events: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Split each device's events into visits wherever the gap between arrivals exceeds ``timeout``.

    Events in the same time bucket of width ``timeout`` always belong to the same visit, so the
    window sorts each device's buckets rather than its individual events.
    """
    bucket_keys = ["domain_userid", "slot"]
    bucketed_events = events.withColumn(
        "slot", time_bucket("collector_tstamp", timeout)
    )
    bucket_bounds = bucketed_events.groupBy(bucket_keys).agg(
        F.min("collector_tstamp").alias("first"),
        F.max("collector_tstamp").alias("last"),
    )
    device_window = Window.partitionBy("domain_userid").orderBy("slot")
    is_same_visit = micros_between(lag("last").over(device_window), "first") <= micros(
        timeout
    )
    visit_starts = bucket_bounds.withColumn(
        "start", when(is_same_visit, None).otherwise(col("first"))
    )
    visits = visit_starts.select(
        *bucket_keys, F.max("start").over(device_window).alias("visit_start")
    )
    return (
        bucketed_events.join(visits, bucket_keys)
        .groupBy("domain_userid", "visit_start")
        .agg(
            F.max("collector_tstamp").alias("visit_end"),
            count_distinct("event_id").alias("events"),
            count_distinct("session_id").alias("client_sessions"),
        )
    )
