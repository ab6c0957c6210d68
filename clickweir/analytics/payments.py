"""Matching payment submissions with their results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from clickweir.functions.text import is_non_blank, nulls_last
from clickweir.functions.times import micros, micros_between, time_bucket

RESULT_MATCH_WINDOW = timedelta(minutes=10)


def extract_payment_events(events: DataFrame) -> DataFrame:
    """Return payment submission and result events, keyed by ``payment_ref``."""
    is_payment = col("se_action").isin("pay_submit", "pay_result") & is_non_blank(
        "se_property"
    )
    return events.filter(is_payment).selectExpr(
        "se_property AS payment_ref",
        "se_action = 'pay_result' AS is_result",
        "collector_tstamp",
        "se_label",
        "se_value",
    )


def filter_submissions(payment_events: DataFrame) -> DataFrame:
    """Return the submissions from the output of ``extract_payment_events``."""
    return payment_events.filter("NOT is_result").selectExpr(
        "payment_ref", "collector_tstamp AS submitted_at", "se_value AS amount"
    )


def match_payments(
    submissions: DataFrame,
    payment_events: DataFrame,
    match_window: timedelta = RESULT_MATCH_WINDOW,
) -> DataFrame:
    """Return one row per payment, with the earliest result within ``match_window`` of its first submission.

    The join keys are the payment reference and a time bucket, so only results in the same or an
    adjacent bucket are compared.
    """
    payments = submissions.groupBy("payment_ref").agg(
        F.min("submitted_at").alias("submitted_at"), F.max("amount").alias("amount")
    )
    bucket = time_bucket("submitted_at", match_window)
    bucketed_payments = payments.withColumn(
        "slot", explode(sequence(bucket - 1, bucket + 1))
    )
    results = payment_events.filter("is_result").withColumn(
        "slot", time_bucket("collector_tstamp", match_window)
    )
    earliest_results = (
        results.join(bucketed_payments, ["payment_ref", "slot"])
        .filter(
            F.abs(micros_between("submitted_at", "collector_tstamp"))
            <= micros(match_window)
        )
        .groupBy("payment_ref")
        .agg(F.min(nulls_last("collector_tstamp", "se_label")).alias("answer"))
    )
    return payments.join(earliest_results, "payment_ref", "left").selectExpr(
        *payments.columns,
        "answer IS NOT NULL AS answered",
        "answer.collector_tstamp AS answered_at",
        "answer.se_label AS result_label",
    )


def first_matches(matches: DataFrame) -> DataFrame:
    """Merge partial ``match_payments`` outputs, keeping each payment's first submission and its earliest result."""
    earliest_match = F.min(nulls_last("submitted_at", "answered_at", "result_label"))
    return (
        matches.groupBy("payment_ref")
        .agg(earliest_match.alias("best"), F.max("amount").alias("amount"))
        .selectExpr(
            "payment_ref",
            "best.submitted_at",
            "amount",
            "best.answered_at IS NOT NULL AS answered",
            "best.answered_at",
            "best.result_label",
        )
    )
