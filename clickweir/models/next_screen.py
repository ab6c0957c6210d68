"""Next-screen prediction for sessions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from clickweir.analytics.views import VIEW_KEY, build_view_order
from clickweir.models.evaluation import save_report
from clickweir.operators.hot_keys import Total, with_group_totals
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.storage import stored

# Number of observed transitions at which a two-screen context gets the same weight as the first-order estimate.
CONTEXT_PRIOR = 100


def predict_next_screens(
    events: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Fit on the sessions that arrived before ``cutoff`` and predict each transition in the remaining sessions.

    The model is a second-order Markov chain, smoothed towards the first-order one. It is saved as a
    table in ``model_dir`` with its accuracy and that of a most-frequent-successor baseline.
    """
    transitions = checkpoint_eagerly(_extract_transitions(events, cutoff))
    model = stored(_fit(transitions.filter("is_training")), f"{model_dir}/successors")
    scored = _score(transitions.filter("NOT is_training"), model)
    metrics = scored.selectExpr(
        "avg(int(predicted_next <=> actual_next)) AS model_accuracy",
        "avg(int(by_screen.next <=> actual_next)) AS baseline_accuracy",
    )
    save_report(metrics, model_dir)
    return scored.select(
        "session_id",
        "view_number",
        "screen_name",
        "actual_next",
        "predicted_next",
        "probability",
    )


def _extract_transitions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each view that has a successor, with its view number and the previous and next screens."""
    deduplicated = (
        events.dropna(subset="session_id")
        .groupBy(VIEW_KEY)
        .agg(F.min("collector_tstamp").alias("seen"))
    )
    with_arrival = with_group_totals(
        deduplicated, ["session_id"], ["event_id"], arrival=Total.min("seen")
    )
    views = checkpoint_eagerly(
        with_arrival.dropna().select(
            *VIEW_KEY, (col("arrival") < cutoff).alias("is_training")
        )
    )
    order = build_view_order(views)
    numbered = order.with_running(views, {"number": Total.count()})
    return (
        order.with_neighbours(numbered, "screen_name", previous=-1, actual_next=1)
        .filter("actual_next IS NOT NULL")
        .selectExpr(
            "session_id",
            "int(number) AS view_number",
            "previous",
            "screen_name",
            "actual_next",
            "is_training",
        )
    )


def _fit(transitions: DataFrame) -> DataFrame:
    """Compute the most likely successor (``best``) for each context of two, one or zero screens."""
    counts = transitions.groupBy(
        "previous", "screen_name", col("actual_next").alias("next")
    ).count()
    counts = checkpoint_eagerly(counts)

    def sum_counts_by(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys))

    by_screen = counts.groupBy("screen_name", "next").agg(F.sum("count").alias("count"))
    by_screen = by_screen.withColumn(
        "chance", col("count") / sum_counts_by("screen_name")
    ).drop("count")
    best_by_screen = _most_likely_successor(by_screen, "screen_name")
    # Only a successor observed in the context, or the screen's most likely successor, can rank first.
    backoff_candidates = counts.join(best_by_screen, "screen_name").selectExpr(
        "previous", "screen_name", "best.next", "0L"
    )
    smoothed_probability = (col("count") + CONTEXT_PRIOR * col("chance")) / (
        sum_counts_by("previous", "screen_name") + CONTEXT_PRIOR
    )
    by_context = (
        counts.union(backoff_candidates.distinct())
        .dropna(subset="previous")
        .join(by_screen, ["screen_name", "next"])
        .withColumn("chance", smoothed_probability)
    )
    overall = counts.groupBy("next").agg(F.sum("count").alias("count"))
    overall = overall.withColumn(
        "chance", col("count") / counts.select(F.sum("count")).scalar()
    )
    return (
        _most_likely_successor(by_context, "previous", "screen_name")
        .unionByName(best_by_screen, allowMissingColumns=True)
        .unionByName(_most_likely_successor(overall), allowMissingColumns=True)
    )


def _most_likely_successor(
    probabilities: DataFrame, *context_columns: str
) -> DataFrame:
    best_successor = min_by(struct("next", "chance"), struct(-col("chance"), "next"))
    return probabilities.groupBy(*context_columns).agg(best_successor.alias("best"))


def _score(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the next screen from the longest context observed in training."""
    by_context = model.selectExpr("previous", "screen_name", "best AS by_context")
    by_screen = model.filter("previous IS NULL").selectExpr(
        "screen_name", "best AS by_screen"
    )
    overall = model.filter("screen_name IS NULL").select("best").scalar()
    return (
        transitions.join(by_context, ["previous", "screen_name"], "left")
        .join(by_screen, "screen_name", "left")
        .withColumn("best", coalesce("by_context", "by_screen", overall))
        .selectExpr("*", "best.next AS predicted_next", "best.chance AS probability")
    )
