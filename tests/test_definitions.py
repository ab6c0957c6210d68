"""Test that every job with an SQL definition returns the same rows as that SQL."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from clickweir import queries
from clickweir.analytics.views import PAYMENT_STEPS
from clickweir.cli import discover_query_jobs
from clickweir.queries.definitions import load_definition
from tests.comparing import assert_matches_sql
from tests.samples import message, utc, write_table

JOBS = discover_query_jobs()
JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(queries.__file__).parent.glob("*/*.sql")} & set(JOBS)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), load_definition(name), tables)


class EdgeCaseDataGenerator(random.Random):
    """Generate low-cardinality synthetic rows so that ties, hot keys, blanks and boundary values are frequent."""

    def key(
        self, prefix: str, cardinality: int, *edge_values: str | None
    ) -> str | None:
        return self.choice(
            [f"{prefix}-hot", f"{prefix}{self.randrange(cardinality)}"] * 3
            + list(edge_values)
        )

    def time(
        self, step_minutes: int, num_steps: int, null_probability: float = 0
    ) -> datetime | None:
        if self.random() < null_probability:
            return None
        return utc("2024-01-29") + timedelta(
            minutes=step_minutes * self.randrange(num_steps)
        )

    def event(self) -> dict:
        return {
            "event_id": self.key("e", 300),
            "event": "struct",
            "app_id": self.key("app", 2, None),
            "user_id": self.key("u", 60, None, "", None, ""),
            "domain_userid": self.key("d", 40, None, ""),
            "collector_tstamp": self.time(10, 1500),
            "etl_tstamp": utc("2023-12-25") + timedelta(weeks=self.randrange(5)),
            "device_created_tstamp": self.time(2, 400, 0.05),
            "device_sent_tstamp": self.time(2, 400, 0.05),
            "se_action": self.choice(["pay_submit", "pay_result", None]),
            "se_label": self.choice(["ok", "declined", None]),
            "se_property": self.key("ref", 4, None, ""),
            "se_value": self.choice([1.5, 20.0, None]),
            "screen_name": self.choice([*PAYMENT_STEPS, "home", "Home", "", None]),
            "session_id": self.key("s", 50, None, ""),
            "previous_session_id": self.choice(
                [f"s{self.randrange(60)}", *[None] * 8, ""]
            ),
        }

    def run(self) -> dict:
        start = self.time(60, 60, 0.1)
        return {
            "config_id": self.choice([1, self.randrange(25)]),
            "environment_name": self.choice(["PROD", "PROD", "prod"]),
            "run_id": self.randrange(30),
            "start_run_timestamp": start,
            "end_run_timestamp": (start or utc("2024-01-29"))
            + timedelta(hours=self.randrange(-2, 7)),
            "last_known_status": self.choice(
                ["running", "success", "success", "failed", "stopped"]
            ),
            "final_records_processed": self.choice([None, 5]),
            "create_timestamp": self.time(30, 100),
            "update_timestamp": self.time(30, 100),
        }

    def message(self, offset: int) -> dict:
        return message(
            offset,
            self.choice([None, b"", b"xyz"]),
            partition_id=self.randrange(3),
            sequence_number=self.randrange(5) * 2**16 + self.randrange(-4, 4),
            enqueued_time=self.time(30, 300),
        )


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory):
    generator = EdgeCaseDataGenerator(7)
    folder = tmp_path_factory.mktemp("crowded")
    events = [generator.event() for _ in range(1500)]
    runs = [generator.run() for _ in range(500)]
    write_table(folder, "landed_events", events + events[:100])
    write_table(folder, "run_ledger", runs + runs[:50])
    write_table(
        folder, "hub_messages", [generator.message(offset) for offset in range(150)]
    )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "daily_active_users",
        "event_dedup_merge",
        "event_time_correction",
        "identity_stitching",
        "interrupted_runs",
        "page_flow",
        "payment_funnel",
        "run_coverage_gaps",
        "run_health",
        "screen_conversion_odds",
        "screen_rank",
        "sequence_gaps",
        "session_chains",
        "session_summary",
        "stream_device_state",
        "stream_hub_throughput",
        "stream_payment_match",
        "stream_sessions",
        "stream_silent_partitions",
        "top_screen_paths",
        "user_id_backfill",
        "weekly_retention",
    ],
)
def test_job_matches_sql_definition_with_ties_and_hot_keys(spark, crowded_tables, name):
    assert_matches_sql(
        JOBS[name](spark, crowded_tables), load_definition(name), crowded_tables
    )
