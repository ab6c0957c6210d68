"""Command-line entry points for the jobs that a scheduler starts."""

import argparse
import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickweir import queries
from clickweir.functions.times import DAY, LOCAL_ZONE, local_date, local_midnight
from clickweir.operators.routing import EventRouter
from clickweir.plans import replication
from clickweir.plans.compaction import compact_by_day
from clickweir.plans.ingestion import rebuild_days, replay_dead_letters
from clickweir.plans.loads import BatchLoader, UnknownGroup
from clickweir.queries.inputs import load_settings, registry
from clickweir.sources.archive import MessageArchive
from clickweir.sources.batch_table import BATCH_COLUMN
from clickweir.sources.captured_files import validate_avro_files, read_captured_messages
from clickweir.sources.day_table import read_current
from clickweir.sources.event_store import DEAD_LETTER_COLUMN, EventStore
from clickweir.sources.inventory import list_files, with_path_parts
from clickweir.sources.manifests import parse_manifest_lines, read_manifests
from clickweir.sources.message_log import Subscription, read_message_stream
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.storage import exists
from clickweir.sources.tables import read_table
from clickweir.sources.warehouse import Warehouse
from clickweir.streaming.configured import StreamJob, request_stop
from clickweir.streaming.ingest import start_archiving, start_ingest
from clickweir.streaming.status import StreamMonitor


def ingest(spark: SparkSession, args: Namespace) -> int:
    """Stream the whole message log into an event table and dead letters."""
    router = EventRouter(registry(spark, args.tables))
    monitor = StreamMonitor(spark, f"{args.folder}/status", f"{args.name}_status")
    messages = _read_log_stream(spark, args)
    monitor.watch(
        lambda: start_ingest(
            messages, router, args.folder, args.name, args.interval
        ).query
    )
    return 0


def stream(spark: SparkSession, args: Namespace) -> int:
    """Stream one config's events into its target, as a run in the ledger."""
    job = StreamJob(
        load_settings(spark, args.tables),
        _build_warehouse(spark, args),
        args.database,
        open_log=lambda subscriptions: _read_log_stream(spark, args, subscriptions),
        clock=lambda: datetime.now(UTC),
        interval=args.interval,
    )
    return _report_outcomes(
        job.run(args.group, args.environment, args.config_id), "outcome != 'stopped'"
    )


def stop(spark: SparkSession, args: Namespace) -> int:
    """Ask a config's running stream to finish its micro-batch and close its run as stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    active_runs = warehouse.ledger.read().filter(
        f"config_id = {args.config_id} AND last_known_status = 'running'"
    )
    (run_id,) = active_runs.select(F.max("run_id")).first()
    if run_id is None:
        return 1
    request_stop(warehouse, args.config_id, run_id)
    return 0


def capture(spark: SparkSession, args: Namespace) -> int:
    """Archive the message log as Avro files."""
    archive = MessageArchive(spark, args.archive)
    start_archiving(
        _read_log_stream(spark, args), archive, args.folder, args.interval
    ).awaitTermination()
    return 0


def daily_load(spark: SparkSession, args: Namespace) -> int:
    """Load the pending configs of a group from the archive."""
    runs = _build_loader(spark, args).load_daily(args.group, args.environment)
    return _report_outcomes(runs, "last_known_status != 'success'")


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Load a time window of a hub from the archive."""
    request = (
        args.environment,
        args.namespace,
        args.hub,
        args.start,
        args.end,
        args.target,
    )
    return _report_outcomes(
        _build_loader(spark, args).backfill(*request),
        "status IS DISTINCT FROM 'success'",
    )


def replay(spark: SparkSession, args: Namespace) -> int:
    """Check the dead letters of an ingestion again, and add the recovered events to its table."""
    router = EventRouter(registry(spark, args.tables))
    store = EventStore.in_folder(router.no_messages(spark), args.folder)
    replay_dead_letters(
        store.dead_letters.read(), router, store.events.path, args.output, args.name
    )
    return 0


def reprocess(spark: SparkSession, args: Namespace) -> int:
    """Rebuild an event table from the archive files that the broker captured."""
    files = with_path_parts(list_files(spark, args.source)).filter("layout = 'archive'")
    if args.day:
        files = files.filter(col("folder_date").between(args.day - DAY, args.day))
    validated_files = checkpoint_eagerly(validate_avro_files(files, args.source))
    messages = read_captured_messages(validated_files, args.source)
    if args.day:
        messages = messages.filter(local_date("enqueued_time") == args.day)
    rebuild_days(messages, EventRouter(registry(spark, args.tables)), args.output)
    return _report_outcomes(
        validated_files.groupBy("problem").count(), "problem IS NOT NULL"
    )


def compact(spark: SparkSession, args: Namespace) -> int:
    """Rewrite an event table's small files into day folders."""
    events = read_current(spark, args.source).drop(BATCH_COLUMN, DEAD_LETTER_COLUMN)
    compact_by_day(events, args.output, args.file_megabytes * 2**20).register(args.name)
    return 0


def replicate(spark: SparkSession, args: Namespace) -> int:
    """Copy the files that manifests list to another container, and verify each copy."""
    lines = read_manifests(spark, args.manifests).withColumn("kind", lit(args.kind))
    parsed_lines = parse_manifest_lines(lines, local_midnight(args.now).date())
    result = replication.replicate(parsed_lines, args.source, args.replica, args.output)
    result.problems.show(truncate=False)
    return _report_outcomes(result.files.groupBy("status").count(), "status != 'ok'")


def verify(spark: SparkSession, args: Namespace) -> int:
    """Compare a replica with its source, file by file."""
    comparison = replication.verify(spark, args.source, args.replica, args.output)
    return _report_outcomes(
        comparison.groupBy("status").count(), "status IN ('missing', 'mismatch')"
    )


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a ready-made job over a folder of tables, and write its result as Parquet."""
    discover_query_jobs()[args.job](spark, args.tables).write.parquet(args.output)
    spark.read.parquet(args.output).show()
    return 0


def discover_query_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``clickweir.queries`` subpackages, keyed by name."""
    packages = (
        info.name for info in pkgutil.iter_modules(queries.__path__) if info.ispkg
    )
    return {
        name: job
        for module in (
            importlib.import_module(f"{queries.__name__}.{package}")
            for package in packages
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_log_stream(
    spark: SparkSession,
    args: Namespace,
    subscriptions: Sequence[Subscription] | None = None,
) -> DataFrame:
    return read_message_stream(
        spark, args.log_format, dict(args.log_option), args.log_namespace, subscriptions
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if exists(spark, f"{args.tables}/run_ledger.parquet"):
        warehouse.ledger.import_history(read_table(spark, args.tables, "run_ledger"))
    return warehouse


def _build_loader(spark: SparkSession, args: Namespace) -> BatchLoader:
    clock_offset = args.now - datetime.now(UTC)
    return BatchLoader(
        load_settings(spark, args.tables),
        MessageArchive(spark, args.archive),
        _build_warehouse(spark, args),
        clock=lambda: datetime.now(UTC) + clock_offset,
        database=args.database,
    )


def _report_outcomes(outcomes: DataFrame, failure_condition: str) -> int:
    """Print the first rows and return exit code 1 if any row matches ``failure_condition``, else 0."""
    outcomes.show(truncate=40)
    return 0 if outcomes.filter(failure_condition).isEmpty() else 1


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=LOCAL_ZONE)


def _key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_option_specs() -> dict[str, dict]:
    """Return the argparse settings for each option. Options without a default are required."""
    return {
        "tables": {"help": "folder with the service's tables as <name>.parquet"},
        "warehouse": {"help": "folder of the targets and the run ledger"},
        "archive": {"help": "folder of the raw message archive"},
        "folder": {"help": "folder of the stream's checkpoint and outputs"},
        "source": {"help": "folder to read"},
        "replica": {"help": "folder of the copies"},
        "output": {"help": "folder for the result"},
        "name": {"help": "name of the table in SQL"},
        "database": {
            "help": "SQL database of targets that name none",
            "default": "default",
        },
        "group": {"help": "job group", "type": int},
        "environment": {"help": "environment name"},
        "config-id": {"help": "config to run", "type": int},
        "namespace": {"help": "namespace of the hub"},
        "hub": {"help": "name of the hub"},
        "start": {"help": "local date or time, inclusive", "default": ""},
        "end": {"help": "local date or time, exclusive", "default": ""},
        "target": {"help": "table to load instead of the config's", "default": ""},
        "now": {
            "help": "the current time, ISO 8601",
            "type": _time,
            "default": datetime.now(UTC),
        },
        "day": {
            "help": "the only local day to replace",
            "type": date.fromisoformat,
            "default": None,
        },
        "manifests": {"help": "manifest file, or a folder of them"},
        "kind": {"help": "what the manifests list", "choices": ["table", "archive"]},
        "file-megabytes": {"help": "file size to aim for", "type": int, "default": 256},
        "job": {
            "help": "one of: %(choices)s",
            "choices": sorted(discover_query_jobs()),
            "metavar": "JOB",
        },
        "log-format": {"help": "kafka, or a file format", "default": "parquet"},
        "log-option": {
            "help": "reader option as KEY=VALUE",
            "type": _key_value,
            "action": "append",
        },
        "log-namespace": {"help": "namespace of the Kafka topics", "default": ""},
        "interval": {
            "help": "such as '1 minute'; without it, stop when caught up",
            "default": None,
        },
    }


_LOG_OPTIONS = "log-format log-option log-namespace interval"
_COMMANDS = {
    ingest: f"tables folder name {_LOG_OPTIONS}",
    stream: f"tables warehouse group environment config-id database {_LOG_OPTIONS}",
    stop: "warehouse config-id",
    capture: f"archive folder {_LOG_OPTIONS}",
    daily_load: "tables archive warehouse group environment database now",
    backfill: "tables archive warehouse environment namespace hub start end target database now",
    replay: "tables folder name output",
    reprocess: "tables source output day",
    compact: "source output name file-megabytes",
    replicate: "manifests kind source replica output now",
    verify: "source replica output",
    query: "job tables output",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if any run or copy failed, and 2 for invalid arguments."""
    parser = argparse.ArgumentParser(prog="clickweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _build_option_specs()
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names.split():
            subparser.add_argument(
                f"--{name}", required="default" not in options[name], **options[name]
            )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("clickweir")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        return args.command(spark, args)
    except (UnknownGroup, FileNotFoundError) as error:
        parser.error(str(error))
