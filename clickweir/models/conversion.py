"""Predict whether a session will complete a payment, based on its first three screens."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from clickweir.analytics.views import PAYMENT_DONE, VIEW_ORDER, extract_screen_views
from clickweir.models.evaluation import area_under_curve, save_report
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.storage import stored

# Session prefix contexts, from least to most specific. Each has a prior weight: the number of sessions
# at which its own conversion rate gets the same weight as the estimate from the broader contexts.
_CONTEXTS = {
    "area": ("array('area', substring_index(screens[2], ':', 1))", 5),
    "screen": ("array('screen', screens[2])", 10),
    "pair": ("array('pair', screens[1], screens[2])", 100),
    "path": ("array('path') || screens", 200),
}


def predict_conversions(
    events: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Fit on the sessions that arrived before ``cutoff`` and score the remaining sessions.

    The model is a hierarchy of beta-binomial rates that smooths rare prefixes towards their broader
    contexts. It is saved as a table in ``model_dir`` with its AUC and that of a baseline that uses
    the third screen's unsmoothed conversion rate.
    """
    prefixes = checkpoint_eagerly(_extract_session_prefixes(events))
    is_training = col("arrival") < cutoff
    contexts_sql = ", ".join(context for context, _ in _CONTEXTS.values())
    context_counts = (
        prefixes.filter(is_training)
        .selectExpr(
            "converted", f"explode(array(array('any'), {contexts_sql})) AS context"
        )
        .groupBy("context")
        .agg(
            expr(
                "struct(count(*) AS sessions, count_if(converted) AS conversions) AS seen"
            )
        )
    )
    model = stored(context_counts, f"{model_dir}/rates")
    scored = checkpoint_eagerly(_score(prefixes.filter(~is_training), model))
    metrics = area_under_curve(
        scored, "converted", model_auc="probability", baseline_auc="baseline"
    )
    save_report(metrics, model_dir)
    return scored.drop("baseline")


def _extract_session_prefixes(events: DataFrame) -> DataFrame:
    """Return the first three ``screens``, arrival time and label of each session with at least three views."""
    view = struct(VIEW_ORDER)
    # Spark also applies the rank limit before the shuffle, so a long session is never shuffled in full.
    view_number = row_number().over(
        Window.partitionBy("session_id").orderBy(VIEW_ORDER)
    )
    first_views = (
        extract_screen_views(events)
        .withColumn("place", view_number)
        .filter("place <= 3")
        .groupBy("session_id")
        .agg(sort_array(collect_list(view)).alias("views"))
        .filter("size(views) = 3")
    )
    sessions = events.groupBy("session_id").agg(
        F.min("collector_tstamp").alias("arrival"),
        F.max(when(col("screen_name") == PAYMENT_DONE, view)).alias("last_payment"),
    )
    return first_views.join(sessions, "session_id").selectExpr(
        "session_id",
        "arrival",
        "views.screen_name AS screens",
        "coalesce(last_payment > views[2], false) AS converted",
    )


def _score(prefixes: DataFrame, model: DataFrame) -> DataFrame:
    overall_rate = model.filter("context[0] = 'any'").selectExpr(
        "(seen.conversions + 0.5D) / (seen.sessions + 1)"
    )
    prefixes = prefixes.withColumn("overall", coalesce(overall_rate.scalar(), lit(0.5)))
    estimate = "overall"
    for name, (context, prior_weight) in _CONTEXTS.items():
        rates = model.filter(col("context")[0] == name).withColumnRenamed(
            "seen", f"by_{name}"
        )
        prefixes = prefixes.withColumn("context", expr(context)).join(
            rates, "context", "left"
        )
        conversions, sessions = (
            f"coalesce(by_{name}.{c}, 0)" for c in ("conversions", "sessions")
        )
        estimate = f"({conversions} + {prior_weight} * {estimate}) / ({sessions} + {prior_weight})"
    return prefixes.selectExpr(
        "session_id",
        "screens[2] AS third_screen",
        "converted",
        f"{estimate} AS probability",
        "coalesce(by_screen.conversions / by_screen.sessions, 0) AS baseline",
    )
