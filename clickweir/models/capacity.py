"""Capacity planning models: batch cost regression and traffic forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from clickweir.functions.times import HOUR, micros, micros_between
from clickweir.models.evaluation import save_report
from clickweir.sources.scratch import checkpoint_eagerly

HOURS_PER_WEEK = 168
# Weight of each week relative to the following week when estimating an app's traffic level.
WEEKLY_DECAY = 0.7


def fit_batch_costs(batches: DataFrame) -> DataFrame:
    """Estimate each stream's fixed cost per batch and cost per row by least squares over its non-empty batches.

    The estimates are null with fewer than three batches or only one distinct batch size.
    """
    regression_template = "if(count(*) >= 3 AND min(input_rows) < max(input_rows), {}(add_batch_ms, input_rows), NULL)"
    duration_varies = "min(add_batch_ms) < max(add_batch_ms)"
    return (
        batches.filter("input_rows > 0 AND add_batch_ms IS NOT NULL")
        .groupBy("stream_id")
        .agg(
            count("*").alias("batches"),
            expr(regression_template.format("regr_intercept")).alias("fixed_ms"),
            expr(regression_template.format("regr_slope")).alias("ms_per_row"),
            expr(
                f"if({duration_varies}, {regression_template.format('regr_r2')}, NULL)"
            ).alias("r_squared"),
        )
    )


def forecast_traffic(events: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Forecast each app's hourly event count for the week starting at ``cutoff``, using only earlier rows.

    The forecast is the app's recent traffic level times an hour-of-week seasonal profile. Its RMSE is
    saved in ``model_dir`` along with that of a seasonal naive baseline that repeats the previous week.
    """
    hour = floor(micros_between(lit(cutoff), "collector_tstamp") / micros(HOUR)).alias(
        "hour"
    )
    counts = checkpoint_eagerly(
        events.dropna(subset="app_id").groupBy("app_id", hour).count()
    )
    hour_range_sql = (
        f"sequence(floor(min(hour) / 24) * 24, {HOURS_PER_WEEK - 1}) AS hours"
    )
    calendar = counts.filter("hour < 0").groupBy("app_id").agg(expr(hour_range_sql))
    series = (
        calendar.select("app_id", explode("hours").alias("hour"))
        .join(counts, ["app_id", "hour"], "left")
        .fillna({"count": 0})
    )
    previous_week_count = lag("count", HOURS_PER_WEEK, 0).over(
        Window.partitionBy("app_id").orderBy("hour")
    )
    hour_start = timestamp_micros(unix_micros(lit(cutoff)) + col("hour") * micros(HOUR))
    forecast = checkpoint_eagerly(
        _with_forecast(series)
        .withColumn("week_before_events", previous_week_count)
        .filter("hour >= 0")
        .select(
            "app_id",
            hour_start.alias("hour_start"),
            col("count").alias("actual_events"),
            "week_before_events",
            "forecast_events",
        )
    )
    metrics = forecast.selectExpr(
        "sqrt(avg(pow(forecast_events - actual_events, 2))) AS model_rmse",
        "sqrt(avg(pow(week_before_events - actual_events, 2))) AS baseline_rmse",
    )
    save_report(metrics, model_dir)
    return forecast


def _with_forecast(series: DataFrame) -> DataFrame:
    """Add ``forecast_events`` to hourly counts, fitted on the rows with ``hour < 0``.

    Each hour of the week has few observations, so its mean is shrunk towards the hour-of-day mean.
    Shrinkage increases with the share of their difference that is explained by noise.
    """
    hour_of_day_window = "OVER (PARTITION BY app_id, pmod(hour, 24))"
    hour_of_week_window = f"OVER (PARTITION BY app_id, pmod(hour, {HOURS_PER_WEEK}))"
    app_window = "OVER (PARTITION BY app_id)"
    return (
        series.repartition("app_id")
        .selectExpr(
            "*",
            "if(hour < 0, count, NULL) AS known",
            f"if(hour < 0, pow({WEEKLY_DECAY}, -hour / {HOURS_PER_WEEK}), NULL) AS weight",
        )
        .selectExpr(
            "*",
            f"avg(known) {hour_of_day_window} AS daily",
            f"avg(known) {hour_of_week_window} AS weekly",
            f"var_samp(known) {hour_of_week_window} / greatest(count(known) {hour_of_week_window}, 1) AS noise",
            f"sum(known * weight) {app_window} / sum(weight) {app_window} / avg(known) {app_window} AS growth",
        )
        .selectExpr(
            "*",
            f"""greatest(0, 1 - try_divide(avg(noise) {app_window}, avg(pow(weekly - daily, 2)) {app_window}))
                AS trust""",
        )
        .selectExpr(
            *series.columns,
            "growth * (daily + trust * coalesce(weekly - daily, 0)) AS forecast_events",
        )
    )
