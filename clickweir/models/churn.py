"""Churn prediction for recently active users."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size, when

from clickweir.functions.text import is_non_blank
from clickweir.functions.times import local_date, micros, micros_between
from clickweir.models.classifier import fit_classifier, with_probability
from clickweir.models.evaluation import area_under_curve, save_report
from clickweir.sources.scratch import checkpoint_eagerly

LOOKBACK = timedelta(days=14)
HORIZON = timedelta(days=7)

# `idle` and `known` are the times since the user's last and first event, as fractions of the lookback window.
_FEATURES = ("idle", "sqrt(idle)", "known", "ln(active_days)")


def predict_churn(events: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Score the users active before ``cutoff`` by their probability of being inactive the following week.

    The model is trained with a cutoff one week earlier, so its labels also predate ``cutoff``.
    It is saved in ``model_dir`` with its AUC and that of a baseline that ranks users by idle time.
    """
    fit_classifier(
        _build_examples(events, cutoff - HORIZON), _FEATURES, "churned", model_dir
    )
    scored = checkpoint_eagerly(
        with_probability(_build_examples(events, cutoff), _FEATURES, model_dir)
    )
    metrics = area_under_curve(
        scored, "churned", model_auc="probability", baseline_auc="idle"
    )
    save_report(metrics, model_dir)
    return scored.select(
        "user_id", "active_days", "last_seen", "churned", "probability"
    )


def _build_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    event_time = col("collector_tstamp")
    pre_cutoff_time = when(event_time < cutoff, event_time)
    return (
        events.filter(
            is_non_blank("user_id")
            & (event_time >= cutoff - LOOKBACK)
            & (event_time < cutoff + HORIZON)
        )
        .groupBy("user_id")
        .agg(
            size(collect_set(local_date(pre_cutoff_time))).alias("active_days"),
            F.max(pre_cutoff_time).alias("last_seen"),
            (
                micros_between(F.max(pre_cutoff_time), lit(cutoff)) / micros(LOOKBACK)
            ).alias("idle"),
            (
                micros_between(F.min(pre_cutoff_time), lit(cutoff)) / micros(LOOKBACK)
            ).alias("known"),
            (F.max(event_time) < cutoff).alias("churned"),
        )
        .filter("active_days > 0")
    )
