"""Audit the run ledger for failed runs, coverage gaps and overlapping loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from clickweir.functions.times import MINUTE, micros_between, time_bucket
from clickweir.operators.bookkeeping import ControlTables
from clickweir.operators.enrich import is_good
from clickweir.operators.hot_keys import (
    SlicedOrder,
    Total,
    exact_median,
    with_group_totals,
)
from clickweir.sources.run_ledger import LOAD_KEY, RUN_KEY
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.tables import HUB_KEY

_WINDOW_COLUMNS = ["start_run_timestamp", "end_run_timestamp"]
_CELL_KEY = ["start_cell", "end_cell"]
_IS_SUCCESS = "last_known_status = 'success'"
_IS_FAILURE = "last_known_status = 'failed'"


def run_health(ledger: DataFrame) -> DataFrame:
    """Compute each load's success rate, record count, median duration and current failure streak."""
    runs = ledger.distinct()
    last_success = Total.max(expr(f"if({_IS_SUCCESS}, create_timestamp, NULL)"))
    counts = (
        with_group_totals(
            runs, LOAD_KEY, ["run_id", "create_timestamp"], last_success=last_success
        )
        .groupBy(LOAD_KEY)
        .agg(
            expr("count(*) AS runs"),
            expr(f"count_if({_IS_SUCCESS}) AS successes"),
            expr(f"count_if({_IS_FAILURE}) AS failures"),
            expr(
                f"sum(final_records_processed) FILTER (WHERE {_IS_SUCCESS}) AS records_loaded"
            ),
            expr(
                f"count_if({_IS_FAILURE} AND (create_timestamp > last_success) IS NOT FALSE) AS streak"
            ),
        )
    )
    duration = micros_between("create_timestamp", "update_timestamp")
    successes = runs.filter(_IS_SUCCESS).withColumn("micros", duration)
    return counts.join(
        exact_median(successes, LOAD_KEY, "micros", "median"), LOAD_KEY, "left"
    ).selectExpr(
        *LOAD_KEY,
        "runs",
        "successes",
        "failures",
        "try_divide(successes, successes + failures) AS success_rate",
        "coalesce(records_loaded, 0) AS records_loaded",
        "median / 1e6 AS median_seconds",
        "streak AS failure_streak",
    )


def find_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Find the maximal gaps and overlaps between the windows of each load's successful runs.

    A sweep line over the window bounds counts the runs covering each interval between consecutive bounds.
    """
    windows = ledger.filter(
        f"{_IS_SUCCESS} AND start_run_timestamp < end_run_timestamp"
    )
    bounds = (
        windows.select(*RUN_KEY, *_WINDOW_COLUMNS)
        .distinct()
        .selectExpr(
            *LOAD_KEY,
            "stack(2, start_run_timestamp, 1, end_run_timestamp, -1) AS (at, step)",
        )
        .groupBy(*LOAD_KEY, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    bounds = checkpoint_eagerly(bounds)
    order = SlicedOrder.balanced(bounds, LOAD_KEY, ["at"])
    coverage = order.with_running(bounds, {"covering": Total.sum("step")})
    # A new range starts wherever coverage changes between zero, one and multiple runs.
    is_transition = expr("int(least(covering, 2) != least(covering - step, 2))")
    flagged_bounds = checkpoint_eagerly(coverage.withColumn("turn", is_transition))
    numbered_bounds = order.with_running(flagged_bounds, {"turns": Total.sum("turn")})
    # Each bound starts an interval in its own range, and a transition also closes the previous range.
    range_assignments = (
        "stack(2, turns, covering, turns - turn, bigint(NULL)) AS (number, runs)"
    )
    return (
        numbered_bounds.selectExpr(*LOAD_KEY, "at", range_assignments)
        .groupBy(*LOAD_KEY, "number")
        .agg(
            F.min("at").alias("range_start"),
            F.max("at").alias("range_end"),
            expr("if(max(runs) = 0, 'gap', 'overlap') AS finding"),
            F.max("runs").alias("max_runs"),
        )
        .filter("max_runs != 1 AND range_start < range_end")
        .drop("number")
    )


def recount_runs(
    control: ControlTables, validated_events: DataFrame, since: datetime
) -> DataFrame:
    """Reconcile each successful run's recorded count with the events in its window, from ``since`` onward.

    Window bounds are sorted together with each hub's events and counts are derived from running totals,
    so each event is aggregated once regardless of how many windows contain it.
    """
    start, end = map(col, _WINDOW_COLUMNS)
    run_key = ["config_id", "run_id", *_WINDOW_COLUMNS]
    runs = control.runs.filter(
        expr(_IS_SUCCESS) & (start >= since) & (end > start) & (end <= control.now)
    )
    runs = runs.join(control.configs, LOAD_KEY, "left_semi").groupBy(run_key)
    runs = checkpoint_eagerly(
        runs.agg(F.max("final_records_processed").alias("recorded"))
    )
    bounds = runs.join(control.config_hubs().dropna(), "config_id").selectExpr(
        *run_key,
        *HUB_KEY,
        "stack(2, start_run_timestamp, 1, end_run_timestamp, -1) AS (at, sign)",
    )
    counts_by_time = (
        validated_events.select(
            *HUB_KEY, col("enqueued_time").alias("at"), is_good().alias("is_good")
        )
        .unionByName(bounds.select(*HUB_KEY, "at"), allowMissingColumns=True)
        .groupBy(*HUB_KEY, "at")
        .agg(
            expr("count_if(is_good) AS good"),
            expr("count_if(NOT is_good) AS bad"),
            expr("any(is_good IS NULL) AS is_bound"),
        )
    )
    suffix_sums = SlicedOrder(
        HUB_KEY, ["at"], time_bucket("at", 5 * MINUTE)
    ).with_running(
        checkpoint_eagerly(counts_by_time),
        from_here={"good_left": Total.sum("good"), "bad_left": Total.sum("bad")},
    )
    counts = (
        bounds.join(suffix_sums.filter("is_bound"), [*HUB_KEY, "at"])
        .groupBy(run_key)
        .agg(
            expr("sum(sign * good_left) AS good_events"),
            expr("sum(sign * bad_left) AS bad_events"),
        )
    )
    finding = """CASE WHEN recorded IS NULL THEN 'unrecorded' WHEN recorded < good_events THEN 'short'
                      WHEN recorded > good_events THEN 'excess' ELSE 'ok' END AS finding"""
    return (
        runs.join(counts, run_key, "left")
        .fillna(0, ["good_events", "bad_events"])
        .selectExpr("*", finding)
    )


def interrupted_runs(
    ledger: DataFrame, now: datetime, stale_after: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find runs stuck in ``running`` for longer than ``stale_after`` and report their recovery state.

    ``recovered_by`` is the lowest id among later successful runs whose window covers the stale run's.
    """
    key_columns = [*RUN_KEY, "create_timestamp", *_WINDOW_COLUMNS]
    is_stale = (col("last_known_status") == "running") & (
        col("create_timestamp") < now - stale_after
    )
    flagged_runs = ledger.select(*key_columns, is_stale.alias("is_stale"))
    last_created = Total.max("create_timestamp")
    stale = with_group_totals(
        flagged_runs.distinct(), LOAD_KEY, key_columns, newest=last_created
    ).filter("is_stale")
    stale = checkpoint_eagerly(stale)
    successes = ledger.filter(_IS_SUCCESS).selectExpr(
        *key_columns, "false AS is_question"
    )
    runs = successes.unionByName(
        stale.withColumn("is_question", lit(True)), allowMissingColumns=True
    )

    # In each cell, find the lowest successful run id after each stale run (is_question). Stale runs sort
    # after successful runs with the same timestamp, so only strictly later runs match.
    timeline = checkpoint_eagerly(
        _assign_covering_cells(runs.dropna(subset=_WINDOW_COLUMNS))
    )
    order = SlicedOrder.balanced(
        timeline, [*LOAD_KEY, *_CELL_KEY], ["create_timestamp", "is_question", "run_id"]
    )
    min_success_id = Total.min(expr("if(is_question, NULL, run_id)"))
    matches = order.with_running(timeline, from_here={"recovered_by": min_success_id})
    return (
        stale.unionByName(matches.filter("is_question"), allowMissingColumns=True)
        .groupBy(*key_columns, "newest")
        .agg(F.min("recovered_by").alias("recovered_by"))
        .selectExpr(
            *key_columns,
            """CASE WHEN recovered_by IS NOT NULL THEN 'recovered'
                    WHEN newest > create_timestamp THEN 'restarted' ELSE 'open' END AS state""",
            "recovered_by",
        )
    )


def _assign_covering_cells(runs: DataFrame) -> DataFrame:
    """Bucket runs so a successful run shares a cell with a stale run if and only if it covers that run's window.

    Stale runs are flagged by ``is_question``. Each bound is replaced by its rank, the running count of stale
    runs (starts ascending, ends descending), so a covering window has a lower rank at both ends. The lower of
    two ranks has a 0 at the first differing bit, so a successful run is assigned the prefix before each of
    its 0 bits and a stale run the prefix before each of its 1 bits. This avoids a pairwise join, and each run
    is assigned to O(log^2 n) cells, where n is the number of stale runs in its load.
    """
    stale_count = Total.sum(col("is_question").cast("bigint"))
    runs = with_group_totals(
        runs, LOAD_KEY, ["run_id", "create_timestamp"], questions=stale_count
    ).filter("questions > 0")
    runs = runs.selectExpr(
        "*",
        "start_run_timestamp AS start_cell",
        "-unix_micros(end_run_timestamp) AS end_cell",
    )
    for cell_col in _CELL_KEY:
        runs = checkpoint_eagerly(runs)
        order = SlicedOrder.balanced(
            runs, LOAD_KEY, [cell_col, "is_question", "create_timestamp", "run_id"]
        )
        runs = (
            order.with_running(runs, {"rank": stale_count})
            .drop(cell_col)
            .withColumnRenamed("rank", cell_col)
        )
    for cell_col in _CELL_KEY:
        bits = f"filter(sequence(0, length(bin(questions)) - 1), bit -> getbit({cell_col}, bit) = int(is_question))"
        prefixes = (
            f"transform({bits}, bit -> shiftright({cell_col} + {2**62}, bit + 1))"
        )
        runs = runs.withColumn(cell_col, explode(expr(prefixes)))
    return runs
