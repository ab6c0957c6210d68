"""Test that sketch estimates stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from clickweir.analytics.audience import (
    build_daily_user_sketches,
    estimate_rolling_users,
)
from clickweir.queries import behaviour
from tests.comparing import collect_rows
from tests.samples import read_rows, utc, write_table


@pytest.fixture(scope="module")
def folder(spark, large_tables, tmp_path_factory):
    """Write the sample events plus edge cases: blanks, duplicates, date gaps and sub-millisecond delays."""
    start = utc("2023-06-01 16:00")
    microsecond = timedelta(microseconds=1)
    cases = [
        ("a", 0, 1001),
        ("A", 6, 998),
        ("", 7, None),
        ("b", 27, 2999),
        ("b", 28, 999),
    ]
    edge_case_rows = [
        {
            "app_id": app_id,
            "user_id": user_id,
            "collector_tstamp": start + timedelta(days) - microsecond,
            "device_created_tstamp": start + 999 * microsecond,
            "device_sent_tstamp": sent_offset_us
            and start + sent_offset_us * microsecond,
        }
        for app_id in ("", None)
        for user_id, days, sent_offset_us in cases
    ]
    path = tmp_path_factory.mktemp("estimates")
    write_table(
        path,
        "landed_events",
        read_rows(large_tables, "landed_events") + edge_case_rows * 2,
    )
    return str(path)


@pytest.fixture(scope="module")
def events(folder):
    rows = read_rows(folder, "landed_events")
    return [
        row | {"day": (row["collector_tstamp"] + timedelta(hours=8)).date()}
        for row in rows
    ]


def test_rolling_user_estimates_are_within_error_bounds(spark, folder, events):
    daily_users = defaultdict(set)
    for row in events:
        if row["user_id"]:
            daily_users[row["app_id"], row["day"]].add(row["user_id"])
    actual = collect_rows(behaviour.approx_rolling_users(spark, folder))
    assert len(actual) == len(daily_users) and {row[:2] for row in actual} == set(
        daily_users
    )
    for app_id, day, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact_count = len(
                set().union(
                    *(
                        daily_users.get((app_id, day - timedelta(lag)), ())
                        for lag in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_high_cardinality_sketch_is_compact_and_accurate(spark):
    events_df = spark.range(400_000).selectExpr(
        "'app' AS app_id",
        "string(id % 300000) AS user_id",
        "timestamp_seconds(id DIV 200000 * 86400) AS collector_tstamp",
    )
    sketches_df = build_daily_user_sketches(events_df)
    assert all(len(row.sketch) < 20_000 for row in sketches_df.collect())
    second_day = estimate_rolling_users(sketches_df).orderBy("local_date").collect()[1]
    assert (second_day.users_1d, second_day.users_7d) == pytest.approx(
        (200_000, 300_000), rel=0.03
    )


def test_delivery_delay_quantiles_are_within_error_bounds(spark, folder, events):
    delays = defaultdict(list)
    for row in events:
        created_at = row["device_created_tstamp"]
        sent_at = row["device_sent_tstamp"]
        if created_at and sent_at and sent_at >= created_at:
            delays[row["day"], row["tracker_version"]].append(
                (sent_at - created_at) // timedelta(milliseconds=1)
            )
    actual = collect_rows(behaviour.approx_delivery_delay(spark, folder))
    assert len(actual) == len(delays)
    for day, version, count, max_delay, *estimates in actual:
        sorted_delays = sorted(delays[day, version])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert estimate in sorted_delays[max(min_rank - 1, 0) : max_rank]
