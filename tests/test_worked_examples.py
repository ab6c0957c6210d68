"""Test jobs on small inputs with hand-computed results, so correctness does not rely on the SQL alone."""

import json
from datetime import date

import pytest

from clickweir.queries import files, monitoring, runs, schemas
from tests.comparing import assert_rows
from tests.samples import (
    CONNECTION,
    body,
    config,
    entity,
    event,
    message,
    utc,
    write_table,
)

CART = "com.shop/cart/jsonschema"


@pytest.fixture
def run_job(spark, tmp_path):
    def run(job, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return job(spark, str(tmp_path))

    return run


def day(day_of_month):
    return day_of_month and utc(f"2024-01-{day_of_month:02d}")


def make_ledger_row(run_id, status, start_day, end_day, created=1, **overrides):
    """Build a run ledger row, for config 1 by default, with timestamps given as days of January 2024."""
    times = {
        "start_run_timestamp": day(start_day),
        "end_run_timestamp": day(end_day),
        "create_timestamp": day(created),
    }
    return (
        {
            "config_id": 1,
            "environment_name": "PROD",
            "run_id": run_id,
            "last_known_status": status,
        }
        | times
        | overrides
    )


def make_registry_row(version, **schema):
    repository = {"repository": "main", "priority": 0, "vendor_prefixes": []}
    return {
        "schema_uri": f"iglu:{CART}/{version}",
        "json_schema": json.dumps(schema),
        **repository,
    }


def test_run_descriptors(run_job):
    requests = [(9, None), (2, None), (1, None), (1, 2), (1, 3), (1, 99)]
    result_df = run_job(
        runs.run_descriptors,
        run_requests=[
            {
                "request_id": n,
                "kind": "regular",
                "environment_name": "PROD",
                "group_id": group,
                "config_id": config_id,
            }
            for n, (group, config_id) in enumerate(requests)
        ],
        load_configs=[
            config(1),
            config(2, group_id=2, active_flag="n"),
            config(3, conn_name="unknown"),
        ],
        connection_configs=[
            CONNECTION | {"event_consumer_group": group} for group in (None, "b", "a")
        ],
        run_ledger=[
            make_ledger_row(4, "success", 27, 28),
            make_ledger_row(6, "failed", 28, 29),
        ],
    )
    rejected_rows = [
        (n, code, None, None, None, None)
        for n, code in ((0, -1), (1, -99), (4, -98), (5, -98))
    ]
    assert_rows(
        result_df.select(
            "request_id",
            "return_code",
            "config_id",
            "run_id",
            "window_start",
            "event_consumer_group",
        ),
        [
            *rejected_rows,
            (2, 0, 1, 7, day(28), "a"),
            (3, 0, 2, 1, utc("2024-01-29 16:00"), "a"),
        ],
    )


def test_interrupted_runs(run_job):
    ledger = [
        make_ledger_row(1, "success", 1, 9, created=10),
        *[make_ledger_row(2, "running", 2, 3, created=10)] * 2,
        make_ledger_row(3, "running", 4, 6, created=10),
        make_ledger_row(4, "running", None, 3, created=10),
        make_ledger_row(6, "success", 1, 5, created=11),
        make_ledger_row(5, "success", 2, 3, created=12),
        make_ledger_row(7, "running", 2, 3, created=12),
        make_ledger_row(1, "running", 2, 3, created=31, config_id=2),
    ]
    result_df = run_job(runs.interrupted_runs, run_ledger=ledger).select(
        "run_id", "state", "recovered_by"
    )
    assert_rows(
        result_df,
        [
            (2, "recovered", 5),
            (3, "restarted", None),
            (4, "restarted", None),
            (7, "open", None),
        ],
    )


def test_run_coverage_gaps(run_job):
    windows = [(1, 2), (2, 3), (5, 9), (6, 8), (7, 10)]
    ledger = [
        make_ledger_row(n, "success", *window) for n, window in enumerate(windows)
    ] * 2
    result_df = run_job(
        runs.run_coverage_gaps, run_ledger=[*ledger, make_ledger_row(9, "failed", 3, 5)]
    )
    assert_rows(
        result_df,
        [
            (1, "PROD", day(3), day(5), "gap", 0),
            (1, "PROD", day(6), day(9), "overlap", 3),
        ],
    )


def test_run_count_audit(run_job):
    counts = {1: 2, 2: 1, 3: 3, 4: None}
    ledger = [
        make_ledger_row(n, "success", 25, 26, final_records_processed=count)
        for n, count in counts.items()
    ]
    result_df = run_job(
        runs.run_count_audit,
        run_ledger=[
            *ledger,
            *ledger,
            make_ledger_row(5, "success", 23, 26),
            make_ledger_row(6, "failed", 25, 26),
        ],
        load_configs=[config(1, active_flag="n")],
        connection_configs=[CONNECTION] * 2,
        hub_messages=[
            message(n, body(event(), event(), event("")), f"2024-01-{n}")
            for n in (24, 25, 26)
        ],
        schema_registry=[],
    )
    assert_rows(
        result_df.select("run_id", "good_events", "bad_events", "finding"),
        [
            (1, 2, 1, "ok"),
            (2, 2, 1, "short"),
            (3, 2, 1, "excess"),
            (4, 2, 1, "unrecorded"),
        ],
    )


def test_stream_health_hourly(run_job):
    batches = [
        ("a", 1, "10:00", 100, 1000),
        ("a", 1, "10:01", 0, 5),
        ("a", 4, "10:30", 200, 500),
    ]
    batches += [("b", 6, "11:00", None, None)]
    reports = [
        {
            "id": "s",
            "runId": run_id,
            "batchId": batch_id,
            "timestamp": f"2024-01-01T{time}:00Z",
            "numInputRows": count,
        }
        | {"durationMs": {"triggerExecution": duration_ms}}
        for run_id, batch_id, time, count, duration_ms in batches
    ]
    rows = [
        {"report_id": n, "report": json.dumps(report)}
        for n, report in enumerate(reports)
    ]
    assert_rows(
        run_job(monitoring.stream_health_hourly, progress_reports=rows),
        [
            ("s", utc("2024-01-01 10:00"), 2, 300, 1000, 200.0, 0, 2),
            ("s", utc("2024-01-01 11:00"), 1, 0, None, None, 1, 1),
        ],
    )


def test_schema_drift(run_job):
    contexts = [
        entity(f"{CART}/1-0-0", total=1, Total=1.0, tags=None),
        entity(f"{CART}/2-0-0", total=1),
    ]
    result_df = run_job(
        schemas.schema_drift,
        hub_messages=[
            message(n, body(event(contexts=contexts)), f"2024-01-0{n}") for n in (1, 2)
        ],
        schema_registry=[make_registry_row("1-0-0", properties={"total": {}})],
    )
    fields = [
        ("1-0-0", "Total", "number", True),
        ("1-0-0", "tags", "null", True),
        ("2-0-0", "total", "integer", False),
    ]
    assert_rows(
        result_df,
        [
            (f"iglu:{CART}/{version}", *rest, 2, day(1), day(2))
            for version, *rest in fields
        ],
    )


def test_schema_upgrade_impact(run_job):
    contexts = [
        entity(f"{CART}/1-0-9", **dict.fromkeys(field_names, 1))
        for field_names in ("ab", "a", "a", "b", "")
    ]
    contexts += [entity(f"{CART}/1-0-1", b=1), entity(f"{CART}/2-0-0")]
    result_df = run_job(
        schemas.schema_upgrade_impact,
        hub_messages=[message(0, body(event(contexts=contexts)))],
        schema_registry=[
            make_registry_row("1-0-9", required=["a"]),
            make_registry_row("1-0-10", required=["b"]),
        ],
    )
    latest = f"iglu:{CART}/1-0-10"
    assert_rows(
        result_df,
        [
            (f"iglu:{CART}/1-0-9", latest, 1, 2, 1, 1),
            (f"iglu:{CART}/1-0-1", latest, 0, 0, 1, 0),
        ],
    )


def test_config_problems(run_job):
    configs = [
        config(1),
        config(2, active_flag="Y", run_mode=None, target_table_name="target_3"),
        config(3, run_frequency="hourly", conn_name="unknown"),
        config(4, conn_name="twice", target_table_name="", event_struct_layout=None),
    ]
    connections = [
        CONNECTION,
        CONNECTION,
        *(CONNECTION | {"db_name": "twice", "event_hub": hub} for hub in "ab"),
    ]
    result_df = run_job(
        runs.config_problems,
        load_configs=configs,
        connection_configs=connections,
        run_ledger=[],
    )
    expected = {
        2: "unknown_flag unknown_mode shared_target",
        3: "no_window no_connection shared_target",
        4: "conflicting_connections no_target no_layout",
    }
    assert_rows(
        result_df,
        [
            (n, "PROD", problem)
            for n, problems in expected.items()
            for problem in problems.split()
        ],
    )


def test_hub_coverage(run_job):
    other_connections = [
        CONNECTION | {"db_name": hub, "event_hub": hub} for hub in ("quiet", "paused")
    ]
    result_df = run_job(
        runs.hub_coverage,
        load_configs=[
            config(1),
            config(2, conn_name="quiet"),
            config(3, conn_name="paused", active_flag="n"),
        ],
        connection_configs=[CONNECTION, CONNECTION, *other_connections],
        hub_messages=[
            message(0, b"abc"),
            message(1, None),
            message(0, b"a", event_hub="paused"),
        ],
        run_ledger=[],
    )
    assert_rows(
        result_df.drop("event_namespace"),
        [
            ("hub", 2, 3, 1, "covered"),
            ("quiet", 0, 0, 1, "silent"),
            ("paused", 1, 1, 0, "unread"),
        ],
    )


def test_extract_changes(run_job):
    def make_extract_file(extract_day, updates):
        lines = [
            "header",
            *(
                f"{key},,,,2024-01-0{updated_day} 00:00:00,"
                for key, updated_day in updates.items()
            ),
        ]
        path = f"db/t/2024-01-0{extract_day}/a.csv"
        return {
            "file_path": path,
            "container": "source",
            "modified_at": day(9),
            "content": "\n".join(lines).encode(),
        }

    extracts = [
        make_extract_file(5, {1: 2, 2: 2, 3: 2}),
        make_extract_file(6, {1: 3, 2: 2, 3: 1, 4: 1, 5: 1}),
    ]
    assert_rows(
        run_job(files.extract_changes, stored_files=extracts),
        [
            ("db/t", date(2024, 1, 5), 3, 0, 0, 0),
            ("db/t", date(2024, 1, 6), 2, 1, 1, 1),
        ],
    )
