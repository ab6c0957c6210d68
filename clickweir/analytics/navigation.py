"""Navigation reports: screen transitions, paths, funnels, PageRank and goal probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from clickweir.analytics.views import (
    PAYMENT_DONE,
    PAYMENT_STEPS,
    VIEW_KEY,
    VIEW_ORDER,
    count_screen_transitions,
    extract_screen_views,
    build_view_order,
)
from clickweir.functions.sql_text import literals
from clickweir.functions.times import local_date, micros_between
from clickweir.operators.graphs import propagate
from clickweir.operators.hot_keys import exact_median
from clickweir.sources.scratch import checkpoint_eagerly, materialize
from clickweir.sources.storage import create_literal_df


def page_flow(events: DataFrame) -> DataFrame:
    """Count screen transitions and app exits, with their share per source screen and median dwell time."""
    view_struct = struct("screen_name", "device_created_tstamp")
    with_next_view = build_view_order(events).with_neighbours(
        extract_screen_views(events), view_struct, next=1
    )
    transitions = checkpoint_eagerly(
        with_next_view.select(
            "session_id",
            expr(
                "struct(screen_name AS from_screen, next.screen_name AS to_screen) AS move"
            ),
            micros_between("device_created_tstamp", "next.device_created_tstamp").alias(
                "micros"
            ),
        )
    )
    counts = transitions.groupBy("move").agg(
        count("*").alias("moves"), count_distinct("session_id").alias("sessions")
    )
    return counts.join(
        exact_median(transitions, ["move"], "micros", "median"), "move", "left"
    ).selectExpr(
        "move.*",
        "moves",
        "sessions",
        "moves / sum(moves) OVER (PARTITION BY move.from_screen) AS share",
        "median / 1e6 AS median_seconds",
    )


def get_top_paths(
    events: DataFrame, path_length: int = 4, top_n: int = 100
) -> DataFrame:
    """Return the top paths of ``path_length`` screens by session count, ignoring screen reloads."""
    view_order = build_view_order(events)
    screen_changes = materialize(
        view_order.with_neighbours(
            extract_screen_views(events), "screen_name", before=-1
        )
        .filter("screen_name IS DISTINCT FROM before")
        .select(VIEW_KEY)
    )
    screen_cols = [f"screen_{position}" for position in range(1, path_length + 1)]
    paths = view_order.with_neighbours(
        screen_changes, "screen_name", **{c: i for i, c in enumerate(screen_cols)}
    )
    counts = (
        paths.dropna(subset=screen_cols)
        .groupBy(screen_cols)
        .agg(
            count_distinct("session_id").alias("sessions"),
            count("*").alias("occurrences"),
        )
    )
    order_cols = [desc("sessions"), desc("occurrences"), *screen_cols]
    rank = row_number().over(Window.orderBy(*order_cols))
    return counts.orderBy(*order_cols).limit(top_n).select(rank.alias("path_rank"), "*")


def compute_funnel(
    events: DataFrame, steps: Sequence[str] = PAYMENT_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, by local day of first arrival.

    ``steps`` must be distinct screen names.
    """
    session_dates = events.groupBy("session_id").agg(
        local_date(F.min("collector_tstamp")).alias("local_date")
    )
    return (
        _count_steps_reached(events, steps)
        .filter("reached > 0")
        .join(session_dates, "session_id")
        .selectExpr(
            "*", f"posexplode(array({literals(steps)})) AS (place, screen_name)"
        )
        .groupBy("local_date", expr("place + 1 AS step"), "screen_name")
        .agg(expr("count_if(reached > place) AS sessions"))
        .selectExpr(
            "*",
            """try_divide(sessions, lag(sessions) OVER (PARTITION BY local_date ORDER BY step))
               AS conversion""",
        )
    )


def _count_steps_reached(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return the number of funnel steps each session completed, as ``reached``.

    Each session slice is aggregated independently into a summary: for each step, how many steps
    must be complete before the slice for that step to be reached within it. The summaries are
    then folded in slice order.
    """
    funnel_events = events.filter(col("screen_name").isin(*steps))
    views = extract_screen_views(funnel_events).withColumns(
        {
            "slice": build_view_order(funnel_events).slice_of,
            "step": expr(f"array_position(array({literals(steps)}), screen_name)"),
        }
    )
    running_window = Window.partitionBy("session_id", "slice").orderBy(VIEW_ORDER)
    step_numbers = range(1, len(steps) + 1)
    views = views.withColumn("needs", col("step") - 1)
    for step in step_numbers[1:]:
        previous_requirement = F.min(expr(f"if(step = {step - 1}, needs, NULL)")).over(
            running_window
        )
        views = views.withColumn(
            "needs", least("needs", when(col("step") == step, previous_requirement))
        )
    requirements_sql = ", ".join(
        f"min(if(step = {step}, needs, NULL))" for step in step_numbers
    )
    # The collected list is bounded: one summary per slice, and the number of slices is fixed.
    max_step_sql = "array_max(transform(s.needs, (needed, place) -> if(needed <= taken, place + 1, 0)))"
    summaries_sql = "sort_array(collect_list(struct(slice, needs)))"
    reached_sql = (
        f"aggregate({summaries_sql}, 0, (taken, s) -> greatest(taken, {max_step_sql}))"
    )
    return (
        views.groupBy("session_id", "slice")
        .agg(expr(f"array({requirements_sql}) AS needs"))
        .groupBy("session_id")
        .agg(expr(reached_sql).alias("reached"))
    )


def _compute_transition_probabilities(events: DataFrame) -> DataFrame:
    """Return transitions with their source screen's total ``views`` and their probability (``chance``)."""
    source_views = F.sum("moves").over(Window.partitionBy("from_screen"))
    transitions = count_screen_transitions(events).withColumn("views", source_views)
    return checkpoint_eagerly(
        transitions.withColumn("chance", col("moves") / col("views"))
    )


def screen_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each screen over the observed transitions.

    A single virtual node holds the rank that every screen receives uniformly from teleportation
    and dangling nodes. A screen's score is its own value plus the virtual node's, so each
    iteration needs only one join and sum.
    """
    transitions = _compute_transition_probabilities(events)
    screens = transitions.groupBy(col("from_screen").alias("screen_name"), "views").agg(
        expr("count(to_screen) = 0 AS is_dead_end")
    )
    uniform_weight = 1 / max(screens.count(), 1)
    virtual_node_sql = "named_struct('screen', string(NULL))"
    transition_edges = transitions.filter("to_screen IS NOT NULL").selectExpr(
        "struct(from_screen AS screen) AS node",
        "struct(to_screen AS screen) AS receiver",
        f"{damping}D * moves / sum(moves) OVER (PARTITION BY from_screen) AS weight",
    )
    teleport_edges = screens.selectExpr(
        "struct(screen_name AS screen) AS node",
        f"{virtual_node_sql} AS receiver",
        f"if(is_dead_end, 1D, 1 - {damping}D) * {uniform_weight}D AS weight",
    )
    # The virtual node's value is part of every score, so it also propagates along every screen's edges.
    weights = (
        transition_edges.union(teleport_edges)
        .selectExpr(
            f"explode(array(node, {virtual_node_sql})) AS node", "receiver", "weight"
        )
        .groupBy("node", "receiver")
        .agg(F.sum("weight").alias("weight"))
    )
    initial_ranks = create_literal_df(
        events.sparkSession,
        [((None,), uniform_weight)],
        "node struct<screen: string>, value double",
    )
    ranks = propagate(initial_ranks, weights, iterations).selectExpr(
        "node.screen AS screen_name", "value"
    )
    base_rank = ranks.filter("screen_name IS NULL").select("value").scalar()
    score = (coalesce("value", lit(0.0)) + base_rank).alias("score")
    return screens.join(ranks, "screen_name", "left").select(
        "screen_name", "views", score
    )


def compute_goal_probabilities(
    events: DataFrame, goal: str = PAYMENT_DONE, max_transitions: int = 20
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from each screen within ``max_transitions``."""
    transitions = _compute_transition_probabilities(events)
    screens = transitions.selectExpr("from_screen AS screen_name", "views").distinct()
    goal_screen = screens.filter(col("screen_name") == goal)
    reversed_edges = transitions.filter(
        (col("from_screen") != goal) & isnotnull("to_screen")
    ).selectExpr("to_screen AS node", "from_screen AS receiver", "chance AS weight")
    probabilities = propagate(
        goal_screen.selectExpr("screen_name AS node", "1D AS value"),
        reversed_edges.union(
            goal_screen.selectExpr("screen_name", "screen_name", "1D")
        ),
        max_transitions,
    )
    joined = screens.join(
        probabilities.toDF("screen_name", "probability"), "screen_name", "left"
    )
    return joined.fillna({"probability": 0.0})
