"""Evaluate models on held-out data against baselines computed in plain Python."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickweir.models.capacity import forecast_traffic
from clickweir.models.churn import predict_churn
from clickweir.models.conversion import predict_conversions
from clickweir.models.next_screen import predict_next_screens
from clickweir.models.publishers import flag_abnormal_publishers
from clickweir.models.segments import AREAS, segment_users
from clickweir.operators.enrich import validate_messages
from clickweir.queries.inputs import landed_events
from clickweir.queries.predictions import CUTOFF
from tests.comparing import assert_rows, collect_rows
from tests.samples import body, event, message, read_rows, table, utc

WEEK = timedelta(weeks=1)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def events(spark, large_tables):
    return landed_events(spark, large_tables)


@pytest.fixture(scope="module")
def rows(large_tables):
    return read_rows(large_tables, "landed_events")


@pytest.fixture(scope="module")
def sessions(rows):
    """Return screens in view order per session, split into training (started before the cutoff) and held-out sets."""
    training_ids = {
        row["session_id"] for row in rows if row["collector_tstamp"] < CUTOFF
    }
    views = {
        (r["session_id"], r["device_created_tstamp"], r["event_id"], r["screen_name"])
        for r in rows
    }
    training = defaultdict(list)
    held_out = defaultdict(list)
    for session, _, _, screen in sorted(view for view in views if None not in view):
        (training if session in training_ids else held_out)[session].append(screen)
    return training, held_out


def compute_roc_auc(labelled_scores) -> float:
    labels, scores = map(np.array, zip(*labelled_scores))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def report(spark, folder) -> dict:
    return spark.read.json(f"{folder}/report").first().asDict()


def test_next_screen(spark, events, sessions, tmp_path):
    training, held_out = sessions
    result_df = predict_next_screens(events, CUTOFF, str(tmp_path))
    transitions = [
        (session, step, *transition)
        for session, screens in held_out.items()
        for step, transition in enumerate(pairwise(screens), start=1)
    ]
    assert_rows(result_df.select(result_df.columns[:4]), transitions)
    counts = Counter(
        transition for screens in training.values() for transition in pairwise(screens)
    )
    most_common_next = dict(
        sorted(
            counts,
            key=lambda transition: (-counts[transition], transition),
            reverse=True,
        )
    )
    baseline = np.mean(
        [
            most_common_next.get(screen) == next_screen
            for _, _, screen, next_screen in transitions
        ]
    )
    predictions = collect_rows(
        result_df.select("actual_next", "predicted_next", "probability")
    )
    accuracy = np.mean([actual == predicted for actual, predicted, _ in predictions])
    training_labels = {next_screen for _, next_screen in counts}
    assert all(
        predicted in training_labels and 0 <= probability <= 1
        for _, predicted, probability in predictions
    )
    assert accuracy >= baseline - 0.02
    expected = {"model_accuracy": accuracy, "baseline_accuracy": baseline}
    assert report(spark, tmp_path) == pytest.approx(expected)


def test_session_conversion(spark, events, sessions, tmp_path):
    training, held_out = (
        [
            (session, screens[2], "pay:done" in screens[3:])
            for session, screens in split.items()
            if screens[2:]
        ]
        for split in sessions
    )
    result_df = predict_conversions(events, CUTOFF, str(tmp_path))
    assert_rows(result_df.drop("probability"), held_out)
    labels_by_screen = defaultdict(list)
    for _, screen, converted in training:
        labels_by_screen[screen].append(converted)
    baseline = compute_roc_auc(
        (label, np.mean(labels_by_screen.get(screen, [0])))
        for _, screen, label in held_out
    )
    auc = compute_roc_auc(collect_rows(result_df.select("converted", "probability")))
    assert auc >= baseline - 0.05
    assert report(spark, tmp_path) == pytest.approx(
        {"model_auc": auc, "baseline_auc": baseline}
    )


def test_churn(spark, events, rows, tmp_path):
    times_by_user = defaultdict(list)
    retained_users = set()
    for row in rows:
        if row["user_id"] and CUTOFF - 2 * WEEK <= row["collector_tstamp"] < CUTOFF:
            times_by_user[row["user_id"]].append(row["collector_tstamp"])
        elif CUTOFF <= row["collector_tstamp"] < CUTOFF + WEEK:
            retained_users.add(row["user_id"])
    users = [
        (
            user,
            len({(time + 8 * HOUR).date() for time in times}),
            max(times),
            user not in retained_users,
        )
        for user, times in times_by_user.items()
    ]
    result_df = predict_churn(events, CUTOFF, f"{tmp_path}/all")
    assert_rows(result_df.drop("probability"), users)
    baseline = compute_roc_auc(
        (churned, -last_seen.timestamp()) for _, _, last_seen, churned in users
    )
    auc = compute_roc_auc(collect_rows(result_df.select("churned", "probability")))
    assert auc >= baseline - 0.05
    assert report(spark, f"{tmp_path}/all") == pytest.approx(
        {"model_auc": auc, "baseline_auc": baseline}
    )

    pre_cutoff_df = predict_churn(
        events.filter(col("collector_tstamp") < CUTOFF), CUTOFF, f"{tmp_path}/past"
    )
    scores, pre_cutoff_scores = (
        dict(collect_rows(df.select("user_id", "probability")))
        for df in (result_df, pre_cutoff_df)
    )
    assert pre_cutoff_scores == pytest.approx(scores)


def test_traffic_forecast(spark, events, rows, tmp_path):
    counts = Counter(
        (row["app_id"], (row["collector_tstamp"] - CUTOFF) // HOUR) for row in rows
    )
    apps = {app for app, hour in counts if app is not None and hour < 0}
    start = utc("2024-01-14 16:00")
    hourly_counts = [
        (a, start + h * HOUR, counts[a, h], counts[a, h - 168])
        for a in apps
        for h in range(168)
    ]
    result_df = forecast_traffic(events, CUTOFF, f"{tmp_path}/all")
    assert_rows(result_df.drop("forecast_events"), hourly_counts)
    actual, previous_week, forecast = np.array(
        [row[2:] for row in collect_rows(result_df)]
    ).T
    rmse, baseline = (
        np.sqrt(np.mean((predicted - actual) ** 2))
        for predicted in (forecast, previous_week)
    )
    assert forecast.min() >= 0 and rmse <= 0.95 * baseline
    assert report(spark, f"{tmp_path}/all") == pytest.approx(
        {"model_rmse": rmse, "baseline_rmse": baseline}
    )

    pre_cutoff_df = forecast_traffic(
        events.filter(col("collector_tstamp") < CUTOFF), CUTOFF, f"{tmp_path}/past"
    )
    assert_rows(
        pre_cutoff_df.drop("actual_events"),
        collect_rows(result_df.drop("actual_events")),
    )


def test_user_segments(spark, events, rows, tmp_path):
    area_flags = defaultdict(list)
    for user, _, screen in {
        (row["user_id"], row["event_id"], row["screen_name"]) for row in rows
    }:
        if user and screen is not None:
            area_flags[user].append([screen.startswith(f"{area}:") for area in AREAS])
    result_df = segment_users(events, str(tmp_path))
    assert_rows(
        result_df.drop("segment"),
        [(user, *np.mean(flags, axis=0)) for user, flags in area_flags.items()],
    )
    values = np.array([row[1:] for row in collect_rows(result_df)])
    features = values[:, :-1]
    segments = values[:, -1].astype(int)
    assert (
        set(segments) == {0, 1, 2, 3}
        and spark.read.parquet(f"{tmp_path}/centres").count() == 4
    )
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("training_sessions", [0, 1])
def test_models_handle_empty_or_minimal_training_data(
    spark, tmp_path, training_sessions
):
    arrival_times = [CUTOFF, *[CUTOFF - HOUR] * training_sessions]
    event_rows = [
        {
            "event_id": screen,
            "app_id": "app",
            "user_id": "user",
            "session_id": str(arrival_time),
            "screen_name": screen,
            "collector_tstamp": arrival_time,
            "device_created_tstamp": arrival_time,
        }
        for arrival_time in arrival_times
        for screen in "abc"
    ]
    events = table(
        spark,
        "landed_events",
        [*event_rows, {"event_id": "bare", "collector_tstamp": CUTOFF}],
    )
    predictions_df = predict_next_screens(events, CUTOFF, f"{tmp_path}/next").select(
        "predicted_next"
    )
    assert_rows(
        predictions_df, [("b",), ("c",)] if training_sessions else [(None,), (None,)]
    )
    is_valid_probability = "probability BETWEEN 0 AND 1"
    assert (
        predict_conversions(events, CUTOFF, f"{tmp_path}/conversion")
        .filter(is_valid_probability)
        .count()
        == 1
    )
    assert (
        predict_churn(events, CUTOFF, f"{tmp_path}/churn")
        .filter(is_valid_probability)
        .count()
        == training_sessions
    )
    forecast_df = forecast_traffic(events, CUTOFF, f"{tmp_path}/traffic")
    assert (
        forecast_df.filter("forecast_events BETWEEN 0 AND 9").count()
        == 168 * training_sessions
    )
    assert_rows(
        segment_users(events, f"{tmp_path}/segments"), [("user", 0.0, 0.0, 0.0, 0.0, 0)]
    )


def test_flags_only_publishers_with_injected_anomalies(spark, registry):
    rng = random.Random(9)
    log = []

    def publish_events(publisher, event_ids, hours=40, clock_skew=timedelta()):
        for event_id in event_ids:
            time = utc("2024-01-25") + rng.uniform(0, hours) * HOUR
            sent_ms = int((time + clock_skew).timestamp() * 1000) - rng.randrange(5000)
            payload = body(event(event_id, stm=str(sent_ms)))
            log.append(
                message(len(log), payload, enqueued_time=time, publisher=publisher)
            )

    for i in range(60):
        publish_events(
            f"device{i}",
            [f"e{n}" for n in range(rng.randrange(10, 60))] + ["e0", ""][: i % 3],
        )
    publish_events("load test", [f"e{n}" for n in range(3000)], hours=2)
    publish_events("stuck queue", ["e0"] * 40)
    publish_events("broken build", [""] * 40)
    publish_events("wrong clock", [f"e{n}" for n in range(30)], clock_skew=-52 * WEEK)
    publish_events(None, [""] * 500)
    for tick in range(40):
        time = utc("2024-01-25") + timedelta(seconds=4321 * tick)
        log.append(
            message(
                len(log), body(event(f"e{tick}")), enqueued_time=time, publisher="bot"
            )
        )
    scored_df = flag_abnormal_publishers(
        validate_messages(table(spark, "hub_messages", log), registry)
    )
    expected = {
        "load test": "volume,rate",
        "stuck queue": "resends",
        "broken build": "errors",
        "bot": "timer",
    }
    flagged_df = scored_df.filter("is_abnormal").select("publisher", "reasons")
    assert_rows(flagged_df, [*expected.items(), ("wrong clock", "clock")])
