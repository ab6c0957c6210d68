"""Identity resolution across user accounts and devices."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from clickweir.functions.text import is_non_blank, non_blank
from clickweir.functions.times import MINUTE, micros, micros_between
from clickweir.operators.graphs import connected_components
from clickweir.operators.hot_keys import SlicedOrder, Total, with_group_totals
from clickweir.sources.scratch import checkpoint_eagerly


def stitch_identities(events: DataFrame) -> DataFrame:
    """Resolve identities as the connected components of the user-device graph.

    Returns one row per id, with the smallest id in its component as ``identity_id`` and the
    component's user and device counts.
    """
    edges = events.selectExpr(
        "'user:' || nullif(user_id, '') AS user",
        "'device:' || nullif(domain_userid, '') AS device",
    )
    edges = checkpoint_eagerly(edges.distinct())
    nodes = edges.selectExpr("explode(array(user, device)) AS node").dropna().distinct()
    identities = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "substring_index(node, ':', 1) AS id_type",
        "substr(node, instr(node, ':') + 1) AS id_value",
        "coalesce(component, node) AS identity_id",
    )
    count_aggs = {
        f"{id_type}s": Total.sum(expr(f"int(id_type = '{id_type}')"))
        for id_type in ("user", "device")
    }
    with_counts = with_group_totals(
        identities, ["identity_id"], ["id_value"], **count_aggs
    )
    return with_counts.select(*identities.columns, *count_aggs)


def backfill_user_ids(
    events: DataFrame, sign_in_window: timedelta = 30 * MINUTE
) -> DataFrame:
    """Resolve a user id for each distinct device event, recording its source in ``basis``.

    A missing user id is backfilled from the next user on the device within ``sign_in_window``,
    or otherwise forward-filled from the previous user.
    """
    order_cols = ["device_created_tstamp", "event_id"]
    valid_events = events.filter(
        is_non_blank("domain_userid") & isnotnull("device_created_tstamp")
    )
    distinct_events = valid_events.groupBy("domain_userid", *order_cols).agg(
        F.min(non_blank("user_id")).alias("user")
    )
    signed_in_event = when(isnotnull("user"), struct(*order_cols, "user"))
    device_order = SlicedOrder.balanced(valid_events, ["domain_userid"], order_cols)
    with_adjacent_users = device_order.with_running(
        distinct_events,
        {"previous": Total.max(signed_in_event)},
        {"next": Total.min(signed_in_event)},
    )
    micros_to_sign_in = micros_between(
        "device_created_tstamp", "next.device_created_tstamp"
    )
    candidates = {
        "own": col("user"),
        "next": when(micros_to_sign_in <= micros(sign_in_window), col("next.user")),
        "previous": col("previous.user"),
    }
    basis_labels = [when(user.isNotNull(), basis) for basis, user in candidates.items()]
    return with_adjacent_users.select(
        "domain_userid",
        *order_cols,
        coalesce(*candidates.values()).alias("resolved_user_id"),
        coalesce(*basis_labels, lit("none")).alias("basis"),
    )
