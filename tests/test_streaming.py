"""Streaming results match a single batch run, regardless of input order, batching or restarts."""

import random
from pathlib import Path

import pytest
from clickweir.operators.merges import extract_device_values
from clickweir.queries.definitions import load_definition
from clickweir.sources.catalog import create_unique_database
from clickweir.sources.message_log import (
    Subscription,
    build_kafka_options,
    messages_from_kafka,
)
from clickweir.sources.scratch import get_shared_folder
from clickweir.sources.tables import read_table, stream_table
from clickweir.streaming import activity, hub_watch
from clickweir.streaming.ingest import start_deduplicated_ingest
from clickweir.streaming.status import StreamMonitor, start_progress_history
from tests.comparing import assert_rows, collect_rows, run_sql
from tests.samples import body, entity, event, message, read_rows, utc, write_table


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a table, runs a job until caught up, and deletes its last commit."""

    def run(table_name, rows, job):
        write_table(tmp_path, table_name, rows)
        result_df = job(
            stream_table(spark, str(tmp_path), table_name, files_per_batch=1),
            f"{tmp_path}/job",
        )
        delete_last_commit(tmp_path / "job")
        return result_df

    return run


@pytest.fixture
def deliver_shuffled(deliver, tables):
    """Return a helper that feeds a table's rows to a job in random order, split into three batches."""

    def run(table_name, job):
        rows = read_rows(tables, table_name)
        random.Random(1).shuffle(rows)
        return [
            deliver(table_name, rows[batch_index::3], job) for batch_index in range(3)
        ][-1]

    return run


def assert_matches_sql_definition(result_df, query_name, tables):
    expected = run_sql(load_definition(query_name), tables)
    assert_rows(result_df.select(expected.column_names), collect_rows(expected))


@pytest.mark.parametrize(
    "name, source, start",
    [
        ("stream_hub_throughput", "hub_messages", hub_watch.start_throughput),
        ("stream_silent_partitions", "hub_messages", hub_watch.start_silence_watch),
        ("stream_sessions", "landed_events", activity.start_visits),
        ("stream_payment_match", "landed_events", activity.start_payment_match),
    ],
)
def test_live_tables_handle_out_of_order_data_and_retries(
    deliver_shuffled, tables, name, source, start
):
    result_df = deliver_shuffled(
        source, lambda stream_df, job_dir: start(stream_df, job_dir).result()
    )
    assert_matches_sql_definition(result_df, name, tables)


@pytest.mark.parametrize(
    "name, start",
    [
        ("stream_bad_rate_alerts", hub_watch.start_bad_rate_alerts),
        ("stream_page_flow", activity.start_page_flow),
        ("stream_dedup_events", start_deduplicated_ingest),
    ],
)
def test_parsed_event_tables_handle_out_of_order_data_and_retries(
    deliver_shuffled, tables, registry, name, start
):
    result_df = deliver_shuffled(
        "hub_messages",
        lambda log_df, job_dir: start(log_df, registry, job_dir).result(),
    )
    assert_matches_sql_definition(result_df, name, tables)


def test_device_state_handles_out_of_order_data_and_retries(deliver_shuffled, tables):
    devices_df = deliver_shuffled(
        "landed_events", lambda *args: activity.start_device_state(*args).result()
    )
    assert_matches_sql_definition(
        extract_device_values(devices_df), "stream_device_state", tables
    )


def test_progress_view_handles_out_of_order_data_and_retries(
    spark, deliver_shuffled, tables
):
    deliver_shuffled(
        "progress_reports",
        lambda *args: start_progress_history(*args, "batches").result(),
    )
    assert_matches_sql_definition(
        spark.newSession().table("batches"), "progress_history", tables
    )


def test_alert_is_retracted_when_valid_messages_lower_bad_rate(deliver, registry):
    def run_alerts(log_df, job_dir):
        return (
            hub_watch.start_bad_rate_alerts(log_df, registry, job_dir)
            .result()
            .select("events", "top_error")
        )

    invalid_messages = [
        message(0, body(*[event("")] * 10)),
        *(message(offset, None) for offset in range(1, 11)),
    ]
    assert_rows(
        deliver("hub_messages", invalid_messages, run_alerts), [(20, "invalid_field")]
    )
    assert_rows(
        deliver("hub_messages", [message(11, body(*[event()] * 180))], run_alerts), []
    )


@pytest.fixture
def large_registry():
    return {
        f"iglu:v/t{n // 25}/jsonschema/1-0-{n % 25}": {
            "required": [f"f{n}"],
            "properties": {f"f{n}": {"minimum": n}},
        }
        for n in range(2500)
    }


def test_alerts_validate_each_batch_against_its_subset_of_large_registry(
    deliver, large_registry
):
    def run_alerts(log_df, job_dir):
        live_table = hub_watch.start_bad_rate_alerts(
            log_df, large_registry, job_dir, min_events=2
        )
        return live_table.result().select("events", "bad_events", "top_error")

    entities = [
        entity("v/t0/jsonschema/1-0-1"),
        entity("v/t99/jsonschema/1-0-24", f2499=2499),
    ]
    assert_rows(
        deliver(
            "hub_messages", [message(0, body(event(custom=entities[0])))], run_alerts
        ),
        [],
    )
    next_batch = [
        message(1, body(event(custom=entities[1]))),
        message(2, None, enqueued_time=None),
    ]
    assert_rows(
        deliver("hub_messages", next_batch, run_alerts), [(2, 1, "schema_violation")]
    )
    assert_rows(deliver("hub_messages", [], run_alerts), [(2, 1, "schema_violation")])


def test_deduplicated_batches_can_use_different_subsets_of_large_registry(
    deliver, large_registry
):
    def run_ingest(log_df, job_dir):
        events_df = start_deduplicated_ingest(log_df, large_registry, job_dir).result()
        return events_df.select(
            "event_id", "unstruct_event_v_t0_1.f1", "unstruct_event_v_t99_1.f2499"
        )

    t0_entity = entity("v/t0/jsonschema/1-0-1", f1="x")
    t99_entity = entity("v/t99/jsonschema/1-0-24", f2499="y")
    deliver(
        "hub_messages", [message(0, body(event("a", custom=t0_entity)))], run_ingest
    )
    next_batch = [
        message(1, body(event("a", custom=t99_entity), event("b", custom=t99_entity)))
    ]
    assert_rows(
        deliver("hub_messages", next_batch, run_ingest),
        [("a", "x", None), ("b", None, "y")],
    )


def test_max_lateness_drops_late_data_for_closed_windows(deliver):
    def run_throughput(log_df, job_dir):
        live_table = hub_watch.start_throughput(
            log_df, job_dir, "1 day", "1 day", max_lateness="2 days"
        )
        return live_table.result().select("messages")

    deliver(
        "hub_messages",
        [message(0, None, "2024-01-01"), message(1, None, "2024-01-20")],
        run_throughput,
    )
    late_messages = [message(2, None, "2024-01-01"), message(3, None, "2024-01-20")]
    assert_rows(deliver("hub_messages", late_messages, run_throughput), [(1,), (2,)])


def test_late_event_merges_two_visits(deliver):
    def run_visits(events_df, job_dir):
        return (
            activity.start_visits(events_df, job_dir)
            .result()
            .select("visit_start", "events")
        )

    def make_event(time):
        return {
            "domain_userid": "d",
            "event_id": time,
            "collector_tstamp": utc(f"2024-01-01 {time}"),
        }

    first_start = utc("2024-01-01 10:00")
    second_start = utc("2024-01-01 11:00")
    assert_rows(
        deliver(
            "landed_events", [make_event("10:00"), make_event("11:00")], run_visits
        ),
        [(first_start, 1), (second_start, 1)],
    )
    assert_rows(
        deliver("landed_events", [make_event("10:30")], run_visits), [(first_start, 3)]
    )


def test_rejects_existing_table_without_checkpoint(spark, tables, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        activity.start_device_state(
            stream_table(spark, tables, "landed_events"), str(tmp_path)
        )


def test_monitor_records_batches_evicted_from_recent_progress(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    for offset in range(20):
        write_table(tmp_path, "hub_messages", [message(offset, None)])
    log_df = stream_table(session, str(tmp_path), "hub_messages", files_per_batch=1)
    writer = log_df.writeStream.format("noop").trigger(availableNow=True)
    monitor = StreamMonitor(
        session,
        f"{tmp_path}/status",
        f"{create_unique_database(session, str(tmp_path))}.status",
    )
    monitor.watch(lambda: writer.start(checkpointLocation=f"{tmp_path}/checkpoint"))
    assert_rows(monitor.table.read().select("batch_id"), zip(range(20)))


@pytest.mark.parametrize(
    "start",
    [activity.start_device_state, activity.start_visits, activity.start_payment_match],
)
def test_batch_skips_historical_rows_and_cleans_up_scratch_files(
    spark, tmp_path, start
):
    def count_batch_input_rows(day, batch_size):
        fields = {"collector_tstamp": utc(f"2024-01-0{day}"), "se_action": "pay_submit"}
        rows = [
            {
                "domain_userid": f"d{n}",
                "event_id": f"{day}-{n}",
                "se_property": f"p{n}",
                **fields,
            }
            for n in range(batch_size)
        ]
        write_table(tmp_path, "landed_events", rows)
        last_stage = max(get_stage_input_rows(spark), default=-1)
        start(
            stream_table(spark, str(tmp_path), "landed_events"), f"{tmp_path}/job"
        ).query.awaitTermination()
        return sum(
            count
            for stage, count in get_stage_input_rows(spark).items()
            if stage > last_stage
        )

    initial_scratch_paths = set(
        Path(get_shared_folder(spark).removeprefix("file:")).iterdir()
    )
    assert (
        count_batch_input_rows(1, 20_000) >= 20_000
        and count_batch_input_rows(2, 10) < 500
    )
    assert (
        set(Path(get_shared_folder(spark).removeprefix("file:")).iterdir())
        <= initial_scratch_paths
    )


def test_page_flow_reads_historical_views_only_for_continuing_sessions(spark, tmp_path):
    session, screen = (
        f"org.example.tracker/{name}/jsonschema/1-0-0"
        for name in ("client_session", "screen_view")
    )
    registry = {f"iglu:{session}": {}, f"iglu:{screen}": {}}

    def process_views(day, sessions):
        views = (
            event(
                "e",
                [entity(session, sessionId=f"s{n}")],
                entity(screen, name=day),
                dtm=day,
            )
            for n in sessions
        )
        write_table(
            tmp_path, "hub_messages", [message(0, body(*views), f"2024-01-0{day}")]
        )
        last_stage = max(get_stage_input_rows(spark), default=-1)
        log_df = stream_table(spark, str(tmp_path), "hub_messages")
        transitions = collect_rows(
            activity.start_page_flow(log_df, registry, f"{tmp_path}/job").result()
        )
        return (
            transitions,
            sum(
                count
                for stage, count in get_stage_input_rows(spark).items()
                if stage > last_stage
            )
            > 1000,
        )

    assert process_views("1", range(2000)) == ([], True)
    assert process_views("2", [-1]) == ([], False)
    assert process_views("3", [7]) == ([("1", "3", 1)], True)


def get_stage_input_rows(spark):
    """Return input row counts by stage ID for up to 300 stages retained in Spark's status store."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(300)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def test_subscription_sets_kafka_topic_and_consumer_group():
    options = build_kafka_options(
        {"kafka.bootstrap.servers": "{namespace}.example.org:9093"},
        Subscription("n", "h", "g"),
    )
    assert options == {
        "kafka.bootstrap.servers": "n.example.org:9093",
        "subscribe": "h",
        "kafka.group.id": "g",
    }


def test_converts_kafka_records_to_log_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(b"device", b"{}", "wallet", 2, 41, utc("2024-01-01"))], schema
    )
    expected = (41, 41, "ns", "wallet", 2, utc("2024-01-01"), "device", b"{}")
    assert_rows(messages_from_kafka(records_df, "ns"), [expected])
