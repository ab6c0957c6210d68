"""Tests for parsing and analysing valid and malformed progress reports. All reports are synthetic."""

import json

from clickweir.models.capacity import fit_batch_costs
from clickweir.operators.log_audit import compute_consumer_lag
from clickweir.operators.progress import (
    one_per_batch,
    parse_reports,
    get_stream_positions,
)
from tests.comparing import assert_rows
from tests.samples import message, table, utc


def report(**fields) -> str:
    return json.dumps(
        {
            "id": "s",
            "runId": "r",
            "batchId": 1,
            "timestamp": "2024-01-30T10:00:00Z",
            **fields,
        }
    )


def parsed(spark, *reports):
    rows = [
        {"report_id": report_id, "report": text}
        for report_id, text in enumerate(reports)
    ]
    return parse_reports(table(spark, "progress_reports", rows))


def test_drops_reports_without_valid_ids_or_timestamp(spark):
    invalid_ids = [
        report(id=1),
        report(runId=None),
        report(batchId="1"),
        report(batchId=1.0),
    ]
    invalid_times = [
        report(timestamp=time)
        for time in ("2024-02-30T10:00:00Z", "now", "2024", 1706608800)
    ]
    assert parsed(
        spark,
        None,
        "",
        report()[:-1],
        report() + "}",
        f"[{report()}]",
        *invalid_ids,
        *invalid_times,
    ).isEmpty()


def test_mistyped_fields_are_null_and_timestamps_default_to_utc(spark):
    mistyped_fields = {
        "name": 1,
        "numInputRows": "5",
        "inputRowsPerSecond": "NaN",
        "durationMs": [],
        "sources": {},
    }
    actual_df = parsed(
        spark,
        report(timestamp="2024-01-30T10:00:00", sink="text", **mistyped_fields),
        report(
            timestamp="2024-01-30T18:00:00+08:00",
            inputRowsPerSecond=2,
            durationMs={"addBatch": 1.5},
        ),
    )
    columns = [
        "stream_name",
        "input_rows",
        "add_batch_ms",
        "sink_description",
        "offsets_advanced",
    ]
    expected = [(utc("2024-01-30 10:00"), rate, *[None] * 5) for rate in (None, 2.0)]
    assert_rows(actual_df.select("trigger_time", "input_rate", *columns), expected)


def test_offsets_advanced_counts_only_partitions_with_start_and_end_offsets(spark):
    sources = [
        {
            "startOffset": {"a": {"0": 10}},
            "endOffset": {"a": {"0": 11, "1": 99}, "b": {"0": 99}},
        },
        {
            "startOffset": {"0": 100, "7": 5},
            "endOffset": {"c": {"0": 120}, "7": {"0": 400}},
        },
        {"startOffset": None, "endOffset": {"d": {"0": 99}}},
        {"startOffset": {"logOffset": 1}, "endOffset": {"logOffset": 2}},
        "no source",
    ]
    assert_rows(
        parsed(spark, report(sources=sources)).select("offsets_advanced"), [(321,)]
    )


def test_batch_deduplication_prefers_most_input_rows_then_first_report(spark):
    reports = [
        report(name="idle"),
        *(report(numInputRows=0, name=name) for name in ("first", "again")),
    ]
    assert_rows(
        one_per_batch(parsed(spark, *reports)).select("stream_name"), [("first",)]
    )


def test_consumer_lag_is_computed_per_stream_on_shared_partition(spark):
    def make_report(stream_id, *offsets, namespace="ns", time="10:00"):
        sources = [
            {"description": namespace, "endOffset": {"hub": {"0": offset}}}
            for offset in offsets
        ]
        return report(id=stream_id, timestamp=f"2024-01-30T{time}:00Z", sources=sources)

    log = [
        message(1, b"a", "2024-01-01"),
        message(70_000, None, "2024-01-03"),
        message(70_001, b"bcd"),
    ]
    reports = [
        make_report("a", 9, time="09:00"),
        make_report("a", 0, 1),
        make_report("a", time="11:00"),
        make_report("b", 2),
        make_report("c", 70_002),
    ]
    positions_df = get_stream_positions(
        parsed(spark, *reports, make_report("d", 0, namespace=None))
    )
    lag_df = compute_consumer_lag(table(spark, "hub_messages", log), positions_df)
    lagging = [("a", 1, 3, 4, utc("2024-01-01")), ("b", 2, 2, 3, utc("2024-01-03"))]
    zero_lag = [("c", 70_002, 0, 0, None), ("d", 0, 0, 0, None)]
    assert_rows(
        lag_df.drop("event_namespace", "event_hub", "partition_id"), lagging + zero_lag
    )


def test_batch_cost_regression_requires_enough_samples_and_variance(spark):
    streams = {
        "line": [(1, 12), (2, 14), (3, 16), (0, 999), (4, None)],
        "flat": [(1, 5), (2, 5), (3, 5)],
        "one size": [(2, 1), (2, 2), (2, 3)],
        "short": [(1, 1), (2, 2)],
    }
    rows = [(name, *batch) for name, batches in streams.items() for batch in batches]
    fits_df = fit_batch_costs(
        spark.createDataFrame(rows, ["stream_id", "input_rows", "add_batch_ms"])
    )
    null_fits = [("one size", 3, None, None, None), ("short", 2, None, None, None)]
    assert_rows(
        fits_df, [("line", 3, 10.0, 2.0, 1.0), ("flat", 3, 5.0, 0.0, None), *null_fits]
    )
