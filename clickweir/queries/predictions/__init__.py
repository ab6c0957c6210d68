"""Jobs that train models on historical data and evaluate them on a later holdout period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.times import LOCAL_ZONE
from clickweir.models.capacity import forecast_traffic
from clickweir.models.churn import predict_churn
from clickweir.models.conversion import predict_conversions
from clickweir.models.next_screen import predict_next_screens
from clickweir.models.publishers import flag_abnormal_publishers
from clickweir.models.segments import segment_users
from clickweir.queries.inputs import load_validated_events, landed_events
from clickweir.sources.scratch import scratch_folder

# Models are trained on data before this timestamp; the last week of the event table is held out.
CUTOFF = datetime(2024, 1, 15, tzinfo=LOCAL_ZONE)


def next_screen_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the next screen for each screen view in sessions after the cutoff."""
    return predict_next_screens(
        landed_events(spark, folder), cutoff, scratch_folder(spark, "model")
    )


def session_conversion_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict from a session's first three screens whether it will complete a payment."""
    return predict_conversions(
        landed_events(spark, folder), cutoff, scratch_folder(spark, "model")
    )


def churn_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict which recently active users will be inactive in the week starting at the cutoff."""
    return predict_churn(
        landed_events(spark, folder), cutoff, scratch_folder(spark, "model")
    )


def traffic_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each app's hourly event counts for the week starting at the cutoff."""
    return forecast_traffic(
        landed_events(spark, folder), cutoff, scratch_folder(spark, "model")
    )


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four segments based on the app areas they visit."""
    return segment_users(landed_events(spark, folder), scratch_folder(spark, "model"))


def abnormal_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Score each device's publishing behaviour and flag likely bots, load tests and broken builds."""
    return flag_abnormal_publishers(load_validated_events(spark, folder))


def abnormal_public_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag abnormal publishers on the public hub, where they are most likely because it accepts any sender."""
    return flag_abnormal_publishers(
        load_validated_events(spark, folder, "public_messages")
    )
