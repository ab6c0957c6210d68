"""Anomaly detection for publishing devices: bots, load tests and broken builds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    percentile_approx,
    sort_array,
    unix_seconds,
    when,
)

from clickweir.functions.times import MINUTE, time_bucket
from clickweir.operators.enrich import is_good
from clickweir.sources.scratch import checkpoint_eagerly

# Pseudocount added to each ratio's denominator, so that a single occurrence is not flagged as an anomaly.
_SHARE_PRIOR = 20
# Maps each anomaly reason to its feature expression and minimum standard deviation.
_SIGNALS = {
    "volume": ("ln(events)", 0.25),
    "rate": ("ln(events / active_hours)", 0.25),
    "resends": (f"resent_events / (events + {_SHARE_PRIOR})", 0.05),
    "errors": (f"bad_events / (events + {_SHARE_PRIOR})", 0.05),
    "timer": (f"timed_gaps / (active_minutes + {_SHARE_PRIOR})", 0.1),
    # Large enough to tolerate a clock that is only set to the wrong time zone.
    "clock": ("log1p(abs(coalesce(clock_offset_seconds, 0)))", 3.0),
}
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def summarize_publisher_behaviour(validated_events: DataFrame) -> DataFrame:
    """Aggregate each publisher's event count, active time, resends, errors and median clock offset.

    ``timed_gaps`` counts gaps of several minutes that are about as long as the previous gap, which suggests a
    scheduled bot. The set of minutes collected per publisher is bounded by the time range, not by event volume.
    """
    clock_offset = unix_seconds("device_sent_tstamp") - unix_seconds("enqueued_time")
    gap = "(minute - get(minutes, i - 1))"
    previous_gap = "(get(minutes, i - 1) - get(minutes, i - 2))"
    return (
        validated_events.dropna(subset="publisher")
        .groupBy("publisher")
        .agg(
            count("*").alias("events"),
            sort_array(collect_set(time_bucket("enqueued_time", MINUTE))).alias(
                "minutes"
            ),
            (count("event_id") - count_distinct("event_id")).alias("resent_events"),
            count_if(~is_good()).alias("bad_events"),
            percentile_approx(clock_offset, 0.5, 1000).alias("clock_offset_seconds"),
        )
        .selectExpr(
            "* EXCEPT (minutes)",
            "size(array_distinct(transform(minutes, minute -> floor(minute / 60)))) AS active_hours",
            "size(minutes) AS active_minutes",
            f"size(filter(minutes, (minute, i) -> {gap} > 2 AND abs({gap} - {previous_gap}) <= 1)) AS timed_gaps",
        )
    )


def flag_abnormal_publishers(
    validated_events: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Score each publisher by its highest robust z-score across all features.

    The z-scores use each feature's median and interquartile range, which are robust to outliers.
    ``reasons`` lists the features whose z-score exceeds ``threshold``.
    """
    behaviour = checkpoint_eagerly(summarize_publisher_behaviour(validated_events))
    quartiles = behaviour.selectExpr(
        *(
            f"percentile_approx({feature}, array(0.25, 0.5, 0.75))"
            for feature, _ in _SIGNALS.values()
        )
    ).first()
    z_scores = {}
    for (reason, (feature, min_stddev)), feature_quartiles in zip(
        _SIGNALS.items(), quartiles
    ):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        stddev = max((q3 - q1) / _IQR_PER_STDDEV, min_stddev)
        z_scores[reason] = (expr(feature) - median) / stddev
    max_score = greatest(*z_scores.values())
    reasons = [when(score > threshold, reason) for reason, score in z_scores.items()]
    return behaviour.withColumns(
        {
            "anomaly_score": max_score,
            "is_abnormal": max_score > threshold,
            "reasons": concat_ws(",", *reasons),
        }
    )
