"""Streaming views of user activity.

Devices can upload events days late, and a late event can split a screen transition, merge two visits or
match a payment. Instead of dropping late data with a watermark, each job keeps a narrow history table and
recomputes only the rows a micro-batch affects. Results do not depend on batch boundaries or read order.
Lookup timestamps are also stored as integers, for which Parquet keeps min/max statistics.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, unix_micros

from clickweir.analytics.payments import (
    RESULT_MATCH_WINDOW,
    first_matches,
    match_payments,
    extract_payment_events,
    filter_submissions,
)
from clickweir.analytics.sessions import VISIT_TIMEOUT, sessionize_visits
from clickweir.analytics.views import VIEW_ORDER, count_screen_transitions
from clickweir.functions.text import is_non_blank
from clickweir.functions.times import micros
from clickweir.operators.enrich import (
    SCREEN_VIEW,
    validate_messages,
    is_good,
    with_visit_columns,
)
from clickweir.operators.merges import to_device_versions, latest_device_facts
from clickweir.sources.registry import Registry
from clickweir.sources.scratch import materialize
from clickweir.sources.storage import create_empty_df
from clickweir.streaming.runner import (
    StreamHistory,
    LiveTable,
    start_foreach_batch,
    start_merging,
    create_result_table,
)

_TRANSITION_KEY = ["from_screen", "to_screen"]
_TRANSITIONS_SCHEMA = "from_screen string, to_screen string, moves bigint"
_VISIT_KEY = ["domain_userid", "visit_start"]


def start_device_state(
    events: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest state of each device. Use ``extract_device_values`` to read it as plain columns."""
    versions = to_device_versions(events)
    table = create_result_table(
        versions, ["domain_userid"], folder, latest_device_facts
    )
    return start_merging(versions, table, folder, interval)


def start_page_flow(
    messages: DataFrame, registry: Registry, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain screen transition counts directly from the raw message stream.

    The state store holds only the first message timestamp of each session and emits it whenever the session
    receives new rows. Each micro-batch scans the history only back to the earliest of those timestamps.
    """
    valid_events = validate_messages(
        messages, registry, custom_event=SCREEN_VIEW
    ).filter(is_good())
    arrival_expr = "unix_micros(enqueued_time) AS micros"
    views = (
        with_visit_columns(valid_events)
        .selectExpr("client_session_id AS session_id", *VIEW_ORDER, arrival_expr)
        .dropna()
    )
    # Both sides of the union reuse this shuffle, so messages are parsed once. Partitioning by every column
    # stops column pruning from creating a separate shuffle per side and spreads skewed sessions across tasks.
    views = views.repartition(*views.columns)
    session_starts = views.groupBy("session_id").agg(F.min("micros").alias("micros"))
    stream_df = views.unionByName(session_starts, allowMissingColumns=True)
    history = StreamHistory(stream_df, folder)
    table = create_result_table(
        create_empty_df(views.sparkSession, _TRANSITIONS_SCHEMA),
        _TRANSITION_KEY,
        folder,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, history_df = history.record(batch_df, batch_id)
        if batch_id == 0:
            table.replace(_get_transitions(new_df), batch_id)
            return
        affected_sessions = materialize(new_df.select("session_id").distinct())
        recent_views = history_df.filter(
            col("micros") >= _get_min_value(new_df, "micros")
        )
        previous_views = materialize(
            recent_views.join(affected_sessions, "session_id", "left_semi")
        )
        retractions = _get_transitions(previous_views).withColumn(
            "moves", -col("moves")
        )
        deltas = _get_transitions(previous_views.unionByName(new_df)).unionByName(
            retractions
        )
        totals = (
            deltas.unionByName(table.read())
            .groupBy(_TRANSITION_KEY)
            .agg(F.sum("moves").alias("moves"))
        )
        table.replace(totals.filter("moves > 0"), batch_id)

    return LiveTable(
        start_foreach_batch(stream_df, process_batch, folder, interval, "update"), table
    )


def _get_transitions(views: DataFrame) -> DataFrame:
    return count_screen_transitions(views).filter("to_screen IS NOT NULL")


def start_visits(
    events: DataFrame,
    folder: str,
    gap: timedelta = VISIT_TIMEOUT,
    interval: str | None = None,
) -> LiveTable:
    """Sessionize each device's events into visits, split by inactivity gaps in collector time."""
    device_events = events.filter(is_non_blank("domain_userid")).selectExpr(
        "domain_userid",
        "collector_tstamp",
        "event_id",
        "session_id",
        "unix_micros(collector_tstamp) AS micros",
    )
    history = StreamHistory(device_events, folder)

    def build_visits(df: DataFrame) -> DataFrame:
        return sessionize_visits(df, gap).withColumn(
            "end_micros", unix_micros("visit_end")
        )

    table = create_result_table(
        build_visits(create_empty_df(device_events.sparkSession, device_events.schema)),
        _VISIT_KEY,
        folder,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, history_df = history.record(batch_df, batch_id)
        if batch_id == 0:
            table.upsert(build_visits(new_df), batch_id)
            return
        lookback_bounds = new_df.groupBy("domain_userid").agg(
            (F.min("micros") - micros(gap)).alias("reach")
        )
        recent_visits = table.read(
            col("end_micros") >= _get_min_value(lookback_bounds, "reach")
        )
        affected_visits = materialize(
            recent_visits.join(lookback_bounds, "domain_userid").filter(
                "end_micros >= reach"
            )
        )
        replay_starts = affected_visits.groupBy("domain_userid").agg(
            unix_micros(F.min("visit_start")).alias("since")
        )
        replay_events = history_df.filter(
            col("micros") >= _get_min_value(replay_starts, "since")
        ).join(replay_starts, "domain_userid")
        visits = build_visits(
            new_df.unionByName(replay_events.filter("micros >= since").drop("since"))
        )
        changes = visits.join(
            affected_visits.selectExpr(*_VISIT_KEY, "end_micros AS old_end"),
            _VISIT_KEY,
            "full",
        )
        changes = changes.withColumn("end_micros", coalesce("end_micros", "old_end"))
        table.upsert(changes, batch_id, deleted=isnull("visit_end"))

    return LiveTable(
        start_foreach_batch(device_events, process_batch, folder, interval),
        table,
        lambda df: df.drop("end_micros"),
    )


def _get_min_value(df: DataFrame, column: str) -> int | None:
    return df.select(F.min(column)).first()[0]


def start_payment_match(
    events: DataFrame,
    folder: str,
    within: timedelta = RESULT_MATCH_WINDOW,
    interval: str | None = None,
) -> LiveTable:
    """Match each submitted payment to its result, or mark it as having no result yet."""
    payment_events = extract_payment_events(events).withColumn(
        "micros", unix_micros("collector_tstamp")
    )
    history = StreamHistory(payment_events, folder)
    empty_df = create_empty_df(payment_events.sparkSession, payment_events.schema)
    table = create_result_table(
        match_payments(filter_submissions(empty_df), empty_df),
        ["payment_ref"],
        folder,
        first_matches,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A submission and its result can arrive in either order, so search the match window in both directions.
        new_df, history_df = history.record(batch_df, batch_id)
        time_bounds = new_df.select(
            F.min("micros") - micros(within), F.max("micros") + micros(within)
        ).first()
        candidates = history_df.filter(col("micros").between(*time_bounds)).unionByName(
            new_df
        )
        matched = match_payments(filter_submissions(candidates), candidates, within)
        table.merge(
            matched.join(new_df.select("payment_ref").distinct(), "payment_ref"),
            batch_id,
        )

    return LiveTable(
        start_foreach_batch(payment_events, process_batch, folder, interval), table
    )
