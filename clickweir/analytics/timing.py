"""Event time correction for device clock skew, and delivery delay metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx, unix_millis, when

from clickweir.functions.times import local_date, micros_between


def correct_event_times(events: DataFrame) -> DataFrame:
    """Add ``derived_tstamp``: the collector timestamp minus the time spent queued on the device.

    Queue time is the difference between two device timestamps, so clock skew does not affect it.
    ``is_late`` marks events that happened on an earlier local day than they arrived.
    """
    sent_ms = unix_millis("device_sent_tstamp")
    queued_ms = sent_ms - unix_millis("device_created_tstamp")
    derived_tstamp_sql = "timestamp_micros(unix_micros(collector_tstamp) - 1000 * coalesce(queued_ms, 0))"
    return (
        events.withColumn("queued_ms", when(queued_ms >= 0, queued_ms))
        .withColumn("derived_tstamp", expr(derived_tstamp_sql))
        .withColumn("clock_offset_ms", sent_ms - unix_millis("collector_tstamp"))
        .withColumn(
            "is_late", local_date("derived_tstamp") < local_date("collector_tstamp")
        )
    )


def estimate_delivery_delay(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate percentiles of on-device queue time per local day and tracker version."""
    delays = events.filter("device_sent_tstamp >= device_created_tstamp").select(
        local_date("collector_tstamp").alias("local_date"),
        "tracker_version",
        micros_between("device_created_tstamp", "device_sent_tstamp").alias("micros"),
    )
    delay_ms = expr("micros DIV 1000")
    return (
        delays.groupBy("local_date", "tracker_version")
        .agg(
            count("*").alias("events"),
            F.max(delay_ms).alias("max_ms"),
            percentile_approx(delay_ms, [0.5, 0.95, 0.99], int(1 / rank_error)).alias(
                "q"
            ),
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
        )
    )
