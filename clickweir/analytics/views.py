"""Screen view extraction and ordering, shared by all navigation reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from clickweir.operators.hot_keys import SlicedOrder

VIEW_ORDER = ["device_created_tstamp", "event_id", "screen_name"]
VIEW_KEY = ["session_id", *VIEW_ORDER]

# The screens of the payment flow, in order.
PAYMENT_STEPS = ("pay:start", "pay:amount", "pay:confirm", "pay:done")
PAYMENT_DONE = PAYMENT_STEPS[-1]


def extract_screen_views(events: DataFrame) -> DataFrame:
    """Return screen views, deduplicating resent events and repeated rows."""
    return events.select(VIEW_KEY).dropna().distinct()


def build_view_order(events: DataFrame) -> SlicedOrder:
    """Build the per-session view ordering, slicing very large sessions across tasks to avoid skew."""
    return SlicedOrder.balanced(
        events.dropna(subset=VIEW_KEY), ["session_id"], VIEW_ORDER
    )


def count_screen_transitions(events: DataFrame) -> DataFrame:
    """Count screen-to-screen transitions as ``moves``; ``to_screen`` is null for app exits."""
    transitions = build_view_order(events).with_neighbours(
        extract_screen_views(events), "screen_name", to_screen=1
    )
    from_screen = col("screen_name").alias("from_screen")
    return transitions.groupBy(from_screen, "to_screen").agg(count("*").alias("moves"))
