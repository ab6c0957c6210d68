"""Holdout metrics for a model and a simple baseline, stored alongside the model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from clickweir.operators.hot_keys import SlicedOrder, Total

logger = logging.getLogger(__name__)


def area_under_curve(scored: DataFrame, label: str, **scores: str) -> DataFrame:
    """Return one row with the exact ROC AUC of each named score, counting ties as half.

    Scores must be between 0 and 1. The AUC is null unless both classes are present.
    """
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in scores.items()
    )
    score_counts = (
        scored.selectExpr(label, f"stack({len(scores)}, {stack_args}) AS (name, score)")
        .groupBy("name", "score")
        .agg(
            expr(f"count_if({label}) AS positive"),
            expr(f"count_if(NOT {label}) AS negative"),
        )
    )
    cumulative_counts = SlicedOrder(
        ["name"], ["score"], floor(col("score") * 2**16)
    ).with_running(score_counts, {"negative_so_far": Total.sum("negative")})

    def auc_sql(name: str) -> str:
        filter_clause = f"FILTER (WHERE name = '{name}')"
        concordant_pairs = (
            f"sum(positive * (negative_so_far - negative / 2)) {filter_clause}"
        )
        return f"try_divide({concordant_pairs}, sum(double(positive)) {filter_clause} * sum(negative) {filter_clause})"

    return cumulative_counts.selectExpr(
        *(f"{auc_sql(name)} AS {name}" for name in scores)
    )


def save_report(metrics: DataFrame, model_dir: str) -> None:
    """Write a row of metrics as JSON to the model directory."""
    metrics.write.json(f"{model_dir}/report", ignoreNullFields=False)
    logger.info("model quality is reported in %s/report", model_dir)
