"""Reports on the event table: navigation, sessions, audience and identity."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import audience, identity, navigation, sessions, timing
from clickweir.operators.merges import EVENT_PRECEDENCE, id_reused
from clickweir.plans.increments import merge_events, split_into_increments
from clickweir.queries.inputs import landed_events
from clickweir.sources.scratch import scratch_folder
from clickweir.sources.storage import stored

# Load timestamps (`etl_tstamp`) at which the event table is split into increments.
INCREMENT_BOUNDARIES = (
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 15, tzinfo=UTC),
)


def event_dedup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge events in three increments into a table deduplicated by event ID."""
    increments = split_into_increments(
        landed_events(spark, folder), "etl_tstamp", INCREMENT_BOUNDARIES
    )
    merged_df = merge_events(
        increments, scratch_folder(spark, "distinct-events")
    ).read()
    return merged_df.select(
        "event_id",
        *EVENT_PRECEDENCE,
        "copies",
        "last_collected",
        id_reused().alias("id_reused")
    )


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize screen transitions, exits and dwell times."""
    return navigation.page_flow(landed_events(spark, folder))


def top_screen_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 four-screen paths by session count."""
    return navigation.get_top_paths(landed_events(spark, folder))


def payment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions per day that complete each payment funnel step in order."""
    return navigation.compute_funnel(landed_events(spark, folder))


def screen_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each screen's PageRank centrality in the navigation graph."""
    return navigation.screen_rank(landed_events(spark, folder))


def screen_conversion_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a user on each screen completes a payment before exiting."""
    return navigation.compute_goal_probabilities(landed_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's length, entry and exit screens, user and amount paid."""
    return sessions.summarize_sessions(landed_events(spark, folder))


def session_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's position in its app installation's session chain."""
    return sessions.session_chains(landed_events(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active users, new users, devices and sessions, per app and across apps."""
    return audience.daily_active_users(landed_events(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention rates by week for each weekly cohort of new users."""
    return audience.weekly_retention(landed_events(spark, folder))


def device_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by operating system, version and network, with subtotals."""
    return audience.aggregate_by_device(landed_events(spark, folder))


def approx_rolling_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write user sketches per app and day, then estimate rolling 1-, 7- and 28-day distinct users."""
    sketches = audience.build_daily_user_sketches(landed_events(spark, folder))
    return audience.estimate_rolling_users(
        stored(sketches, scratch_folder(spark, "user-sketches"))
    )


def event_time_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Correct event timestamps for device clock skew and flag late-arriving events."""
    timestamp_columns = [
        "collector_tstamp",
        "device_created_tstamp",
        "device_sent_tstamp",
    ]
    return timing.correct_event_times(
        landed_events(spark, folder).select("event_id", *timestamp_columns).distinct()
    )


def approx_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how long devices buffer events, to help set the late-data threshold for loads."""
    return timing.estimate_delivery_delay(landed_events(spark, folder))


def user_id_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute events sent before sign-in to the account used on that device at the time."""
    return identity.backfill_user_ids(landed_events(spark, folder))


def identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Link accounts and devices that were used together into identities."""
    return identity.stitch_identities(landed_events(spark, folder))
