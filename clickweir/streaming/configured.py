"""Config-driven streaming ingestion, tracked in the run ledger."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickweir.functions.text import is_non_blank, non_blank
from clickweir.operators.bookkeeping import LoadSettings
from clickweir.operators.layouts import parse_layouts
from clickweir.operators.routing import EventRouter, split_routed
from clickweir.plans.concurrency import map_concurrently
from clickweir.sources.batch_table import BATCH_COLUMN, BatchTable
from clickweir.sources.catalog import create_database
from clickweir.sources.event_store import EventStore
from clickweir.sources.message_log import Subscription
from clickweir.sources.run_ledger import LOAD_KEY, RUN_KEY
from clickweir.sources.scratch import cached, checkpoint_eagerly
from clickweir.sources.storage import list_child_names, create_literal_df, make_folder
from clickweir.sources.tables import HUB_KEY
from clickweir.sources.warehouse import TARGETS, Warehouse, target_of
from clickweir.streaming.runner import get_batch_name, start_foreach_batch
from clickweir.streaming.status import StreamMonitor

# The job group ID shared by all streams, and the environments they are allowed to run in.
STREAM_GROUP = 0
ENVIRONMENTS = ("dev", "UAT", "UAT1", "UAT2", "PRE", "PROD")
DEFAULT_CONSUMER_GROUP = "$Default"

BAD_PARAMETER = "bad_parameter"
BAD_CONFIG = "bad_config"

# Reads the subscribed hubs of the message log as a single streaming DataFrame.
MessageStreamFactory = Callable[[Sequence[Subscription]], DataFrame]

_AFTER_BATCH = "after_batch"
_WHEN_CAUGHT_UP = "when_caught_up"
_POLL_SECONDS = 0.1
_LAUNCH_REQUEST_SCHEMA = "group_id bigint, environment_name string, config_id bigint"
_RUN_RESULT_SCHEMA = "config_id bigint, environment_name string, run_id bigint, status string, records bigint"
_MESSAGE_COUNT_SCHEMA = "config_id bigint, run_id bigint, event_namespace string, event_hub string, messages bigint"


def request_stop(
    warehouse: Warehouse, config_id: int, run_id: int, catch_up: bool = False
) -> None:
    """Request a graceful stop after the current micro-batch or, with ``catch_up``, once the backlog is drained.

    The request is a marker directory in the warehouse, so any application can create it.
    """
    stop_mode = _WHEN_CAUGHT_UP if catch_up else _AFTER_BATCH
    make_folder(
        warehouse.spark,
        f"{_get_stop_request_folder(warehouse, config_id, run_id)}/{stop_mode}",
    )


def _get_stop_request_folder(warehouse: Warehouse, config_id: int, run_id: int) -> str:
    return f"{warehouse.stream_folder(config_id)}/stop_requests/run_{run_id}"


@dataclass(frozen=True)
class StreamJob:
    """Streams each config's events into its target table. Unqualified table names resolve to ``database``.

    ``clock`` supplies the start and end timestamps of runs. With an ``interval``, a stream runs until
    ``request_stop`` is called for its run; otherwise it stops after processing all available data.
    """

    settings: LoadSettings
    warehouse: Warehouse
    database: str
    open_log: MessageStreamFactory
    clock: Callable[[], datetime]
    interval: str | None = None

    @property
    def intake(self) -> BatchTable:
        """The table of input message counts per run, micro-batch and hub."""
        path = f"{self.warehouse.root}/stream_intake"
        return BatchTable(
            self.warehouse.spark, path, StructType.fromDDL(_MESSAGE_COUNT_SCHEMA)
        )

    def run(self, group_id: int, environment: str, config_id: int) -> DataFrame:
        """Run a single config until its stream terminates."""
        launch_request = (group_id, environment, config_id)
        return self.run_all(
            create_literal_df(
                self.warehouse.spark, [launch_request], _LAUNCH_REQUEST_SCHEMA
            )
        )

    def run_all(self, launch_requests: DataFrame) -> DataFrame:
        """Run streams concurrently, one per row of ``group_id``, ``environment_name`` and ``config_id``."""
        return self.serve(self.open_runs(launch_requests))

    def open_runs(self, launch_requests: DataFrame) -> DataFrame:
        """Open a run for each valid request. Return all requests with their ``refusal`` and ``subscriptions``."""
        control = self.settings.control(self.warehouse.ledger, self.clock())
        requested_loads = launch_requests.select(
            *LOAD_KEY, col("group_id").alias("launched_group")
        )
        configs = requested_loads.join(control.configs, LOAD_KEY, "left")
        connections = control.config_connections().join(
            requested_loads, "config_id", "left_semi"
        )
        planned_runs = control.next_runs(configs).join(
            _get_subscriptions(connections), "config_id", "left"
        )
        validated_runs = checkpoint_eagerly(
            _with_rejection_reason(planned_runs, list(parse_layouts(configs)[0]))
        )
        self.warehouse.ledger.open_runs(
            validated_runs.filter("refusal IS NULL"), control.now
        )
        return validated_runs

    def serve(self, runs_df: DataFrame) -> DataFrame:
        """Execute the runs from ``open_runs`` until their streams terminate, and close them in the ledger.

        Return each config's target and ``outcome`` and, if a run was opened, its ``run_id`` and the
        number of ``records`` written according to the ledger.
        """
        warehouse = self.warehouse
        database = self.warehouse.sql_name(self.database)
        create_database(
            warehouse.spark, database, f"{warehouse.root}/{TARGETS}/{self.database}"
        )
        monitor = StreamMonitor(
            warehouse.spark,
            f"{warehouse.root}/stream_status",
            f"{database}.stream_status",
        )
        layouts, _ = parse_layouts(runs_df)

        def run_stream(run: Row) -> None:
            status, record_count = "failed", None
            try:
                status, record_count = "stopped", self._stream(
                    run, layouts[run.event_struct_layout], monitor
                )
            finally:
                self._close(run, status, record_count)

        # Each stream needs its own driver thread and query plan, so the configs are collected to the driver.
        runs = (
            runs_df.filter("refusal IS NULL")
            .withColumn("target", target_of(self.database))
            .collect()
        )
        map_concurrently(run_stream, runs, workers=len(runs))
        run_results = warehouse.ledger.read().select(
            *RUN_KEY, "last_known_status", "final_records_processed"
        )
        return runs_df.join(run_results, RUN_KEY, "left").selectExpr(
            "config_id",
            "target_table_name",
            "coalesce(refusal, last_known_status) AS outcome",
            "if(refusal IS NULL, run_id, NULL) AS run_id",
            "final_records_processed AS records",
        )

    def intake_by_hub(self, runs_df: DataFrame) -> DataFrame:
        """Return the message count per subscribed hub and the outcome of each run from ``open_runs``."""
        run_hub_key = ["config_id", "run_id", *HUB_KEY]
        message_counts = (
            self.intake.read()
            .groupBy(run_hub_key)
            .agg(F.sum("messages").alias("messages"))
        )
        hubs = runs_df.filter("refusal IS NULL").select(
            *RUN_KEY, inline("subscriptions")
        )
        return (
            hubs.join(message_counts, run_hub_key, "left")
            .join(self.warehouse.ledger.read(), RUN_KEY)
            .selectExpr(
                *run_hub_key,
                "consumer_group",
                "coalesce(messages, 0) AS messages",
                "last_known_status",
                "final_records_processed",
            )
        )

    def _close(self, run: Row, status: str, record_count: int | None) -> None:
        result = (run.config_id, run.environment_name, run.run_id, status, record_count)
        result_df = create_literal_df(
            self.warehouse.spark, [result], _RUN_RESULT_SCHEMA
        )
        self.warehouse.ledger.close_runs(result_df, self.clock())

    def _stream(
        self, run: Row, event_schema: StructType, monitor: StreamMonitor
    ) -> int:
        """Run one stream until it terminates and return the number of events appended to its target."""
        folder = self.warehouse.stream_folder(run.config_id)
        target = self.warehouse.registered_target(run.target, event_schema)
        if not run.subscriptions:
            return 0
        router = EventRouter(self.settings.registry, layout=event_schema)
        dead_letters = EventStore.in_folder(
            router.no_messages(self.warehouse.spark), folder
        ).dead_letters
        run_id_exprs = (f"{run.config_id}L AS config_id", f"{run.run_id}L AS run_id")

        def write_batch(messages: DataFrame, batch_id: int) -> None:
            batch_name = get_batch_name(messages, batch_id)
            with cached(
                router.route_messages(messages, beside=[*HUB_KEY, "event_index"])
            ) as routed:
                message_counts = (
                    routed.filter("event_index <= 0")
                    .groupBy(HUB_KEY)
                    .agg(count("*").alias("messages"))
                )
                outputs = (
                    *split_routed(routed),
                    message_counts.selectExpr(*run_id_exprs, "*"),
                )
                for table, df in zip((target, dead_letters, self.intake), outputs):
                    table.append(df, batch_name)

        def start_query() -> StreamingQuery:
            messages = self.open_log([Subscription(*row) for row in run.subscriptions])
            return start_foreach_batch(messages, write_batch, folder, self.interval)

        existing_batches = target.batch_names()
        query_id = str(
            monitor.watch(
                start_query, steer=lambda query: self._stop_if_asked(run, query)
            ).id
        )
        resumed_after = max(
            (name for name in existing_batches if name.startswith(query_id)),
            default=query_id,
        )
        batch_col = col(BATCH_COLUMN)
        return (
            target.read_with_batch()
            .filter(batch_col.startswith(query_id) & (batch_col > resumed_after))
            .count()
        )

    def _stop_if_asked(self, run: Row, query: StreamingQuery) -> None:
        folder = _get_stop_request_folder(self.warehouse, run.config_id, run.run_id)
        if not (
            stop_requests := list_child_names(self.warehouse.spark, folder, prefix="")
        ):
            return
        if _AFTER_BATCH not in stop_requests:
            query.processAllAvailable()
        last_progress_ts = _get_last_progress_timestamp(query)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _get_last_progress_timestamp(query) == last_progress_ts
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    return progress.timestamp if (progress := query.lastProgress) else None


def _get_subscriptions(connections: DataFrame) -> DataFrame:
    """Collect the non-null hubs of each connected config, with their minimum consumer group and secret reference."""
    consumer_group = coalesce(
        F.min(non_blank("event_consumer_group")), lit(DEFAULT_CONSUMER_GROUP)
    )
    secret_name = F.min(concat("kv_scope", lit("/"), "secret_url"))
    hubs = connections.groupBy("config_id", *HUB_KEY).agg(
        consumer_group.alias("consumer_group"), secret_name.alias("secret_name")
    )
    has_hub_key = isnotnull("event_namespace") & isnotnull("event_hub")
    subscriptions = collect_list(when(has_hub_key, struct(*Subscription._fields)))
    return hubs.groupBy("config_id").agg(
        sort_array(subscriptions).alias("subscriptions")
    )


def _with_rejection_reason(configs: DataFrame, valid_layouts: list[str]) -> DataFrame:
    """Add a ``refusal`` column with the reason a launch request is rejected, or null if it is valid."""
    is_allowed = (col("launched_group") == STREAM_GROUP) & col("environment_name").isin(
        *ENVIRONMENTS
    )
    has_layout = col("event_struct_layout").isin(valid_layouts)
    can_run = (
        is_allowed
        & isnotnull("subscriptions")
        & is_non_blank("target_table_name")
        & has_layout
    )
    rejection_reason = (
        when(can_run, None).when(is_allowed, BAD_CONFIG).otherwise(BAD_PARAMETER)
    )
    return configs.withColumn("refusal", rejection_reason)
