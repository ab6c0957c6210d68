"""Audience metrics: exact distinct counts, cohort retention and HyperLogLog estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    grouping_id,
    hll_sketch_agg,
    trunc,
)

from clickweir.functions.text import is_non_blank, non_blank
from clickweir.functions.times import local_date
from clickweir.sources.scratch import checkpoint_eagerly

# 2^14 registers keep a sketch under 9 KB and its standard error under one percent.
HLL_LG_CONFIG_K = 14


def _count_distinct_non_blank(column: str, alias: str) -> Column:
    return count_distinct(non_blank(column)).alias(alias)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count distinct events, users, devices, sessions and new users by local day, per app and overall."""
    group_keys = ["local_date", "scope"]
    scopes_sql = """explode(array(named_struct('all_apps', false, 'app_id', app_id),
                              named_struct('all_apps', true, 'app_id', string(NULL)))) AS scope"""
    scoped_events = events.select(
        "*", local_date("collector_tstamp").alias("local_date"), expr(scopes_sql)
    )
    activity = scoped_events.groupBy(group_keys).agg(
        count_distinct("event_id").alias("events"),
        _count_distinct_non_blank("user_id", "users"),
        _count_distinct_non_blank("domain_userid", "devices"),
        _count_distinct_non_blank("session_id", "sessions"),
    )
    new_users = (
        scoped_events.filter(is_non_blank("user_id"))
        .groupBy("scope", "user_id")
        .agg(F.min("local_date").alias("local_date"))
        .groupBy(group_keys)
        .agg(count("*").alias("new_users"))
    )
    metrics = ["events", "users", "devices", "sessions", "new_users"]
    return (
        activity.join(new_users, group_keys, "left")
        .fillna({"new_users": 0})
        .select("local_date", "scope.*", *metrics)
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    week = trunc(local_date("collector_tstamp"), "week").alias("week")
    user_weeks = (
        events.filter(is_non_blank("user_id")).select("user_id", week).distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    with_cohorts = user_weeks.withColumn("cohort_week", cohort_week)
    active_counts = checkpoint_eagerly(
        with_cohorts.groupBy("cohort_week", "week").count()
    )
    last_week = active_counts.select(F.max("week")).scalar()
    week_spine = (
        active_counts.filter("week = cohort_week")
        .select(
            "cohort_week",
            col("count").alias("cohort_users"),
            last_week.alias("last_week"),
        )
        .selectExpr(
            "*", "explode(sequence(0, date_diff(last_week, cohort_week), 7)) AS days"
        )
        .withColumn("week", date_add("cohort_week", col("days")))
    )
    return week_spine.join(active_counts, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "int(days DIV 7) AS week_number",
        "cohort_users",
        "coalesce(count, 0) AS active_users",
        "coalesce(count, 0) / cohort_users AS retention",
    )


def aggregate_by_device(events: DataFrame) -> DataFrame:
    """Roll up distinct event, device and session counts by OS type, OS version and network type."""
    dimensions = ["os_type", "os_version", "network_type"]
    flattened = events.selectExpr(
        "*", *(f"get(mobile_context, 0).{name} AS {name}" for name in dimensions)
    )
    counts = flattened.rollup(dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        count_distinct("event_id").alias("events"),
        _count_distinct_non_blank("domain_userid", "devices"),
        _count_distinct_non_blank("session_id", "sessions"),
    )
    return counts.select("depth", *dimensions, "events", "devices", "sessions")


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user ids per app and local day."""
    return (
        events.filter(is_non_blank("user_id"))
        .groupBy("app_id", local_date("collector_tstamp").alias("local_date"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over each trailing window by merging the daily sketches."""
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL))) AS users_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy("app_id", expr("date_add(local_date, age) AS local_date"))
        .agg(*estimates, F.min("age").alias("freshest"))
        .filter("freshest = 0")
        .drop("freshest")
    )
