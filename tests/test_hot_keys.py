"""Sliced windows for skewed keys return the same results as standard window functions."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lead,
    spark_partition_id,
    timestamp_micros,
)

from clickweir.operators.hot_keys import (
    SlicedOrder,
    Total,
    exact_median,
    exact_percentile,
    with_group_totals,
)
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: one hot key has about half the rows; the others have one or two per slice."""
    rng = random.Random(11)
    data = [
        (
            rng.choice([0, rng.randrange(40)]),
            position,
            rng.choice([None, 7, rng.randint(-999, 999)]),
        )
        for position in range(-300, 300)
    ]
    return spark.createDataFrame(data, "key int, place int, value bigint").cache()


@pytest.fixture(params=[1, 7, 40, 10_000, "balanced"])
def order(request, rows):
    if request.param == "balanced":
        return SlicedOrder.balanced(rows, ["key"], ["place"])
    return SlicedOrder(["key"], ["place"], floor(col("place") / request.param))


def test_neighbours_match_lead_and_lag(rows, order):
    offsets = {"second_last": -2, "last": -1, "own": 0, "next": 1, "third_next": 3}
    window = Window.partitionBy("key").orderBy("place")
    expected_df = rows.withColumns(
        {name: lead("value", offset).over(window) for name, offset in offsets.items()}
    )
    assert_rows(
        order.with_neighbours(rows, "value", **offsets), collect_rows(expected_df)
    )


def test_running_totals(rows, order):
    actual_df = order.with_running(
        rows,
        {"total": Total.sum("value"), "most": Total.max("value")},
        {"least": Total.min("value")},
    )
    expected_df = rows.selectExpr(
        "*",
        "sum(value) OVER (PARTITION BY key ORDER BY place)",
        "max(value) OVER (PARTITION BY key ORDER BY place)",
        "min(value) OVER (PARTITION BY key ORDER BY place DESC)",
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_group_totals(rows):
    actual_df = with_group_totals(rows, ["key"], ["place"], total=Total.sum("value"))
    assert_rows(
        actual_df,
        collect_rows(rows.selectExpr("*", "sum(value) OVER (PARTITION BY key)")),
    )


def test_exact_quantiles(rows):
    groups = defaultdict(list)
    for key, _, value in collect_rows(rows.dropna()):
        groups[key].append(value)
    medians = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows(exact_median(rows, ["key"], "value", "median"), medians)
    p95_values = [
        (key, sorted(values)[math.ceil(95 * len(values) / 100) - 1])
        for key, values in groups.items()
    ]
    assert_rows(exact_percentile(rows, ["key"], "value", 95, "high"), p95_values)


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    hot_key_df = session.range(50_000).selectExpr("id DIV 50000 AS key", "id AS place")
    hot_key_df = hot_key_df.withColumn(
        "stuck_clock", timestamp_micros(col("key") + 123_456_789)
    )
    order = SlicedOrder.balanced(hot_key_df, ["key"], ["stuck_clock", "place"])
    for result_df in (
        order.with_neighbours(hot_key_df, "place", answer=1),
        order.with_running(hot_key_df, {"answer": Total.sum("place")}),
        with_group_totals(hot_key_df, ["key"], ["place"], answer=Total.sum("place")),
    ):
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            count("answer").alias("rows")
        )
        assert max(row.rows for row in partition_counts_df.collect()) < 50_000 / 8
