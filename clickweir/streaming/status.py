"""Status tables with one row per micro-batch, for monitoring dashboards."""

import time
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from clickweir.operators.progress import BATCH_KEY, one_per_batch, parse_reports
from clickweir.sources.batch_table import BatchTable
from clickweir.sources.storage import create_literal_df
from clickweir.streaming.runner import LiveTable, start_merging, create_result_table

_POLL_SECONDS = 0.5
_FINAL_REPORT_TIMEOUT_SECONDS = 120


def start_progress_history(
    reports: DataFrame, folder: str, sql_name: str, interval: str | None = None
) -> LiveTable:
    """Deduplicate a stream of sampled progress reports to one row per batch, queryable from any SQL session."""
    parsed = parse_reports(reports)
    table = create_result_table(parsed, BATCH_KEY, folder, one_per_batch)
    table.register(sql_name, precedence="input_rows DESC NULLS LAST, report_id")
    return start_merging(parsed, table, folder, interval)


@dataclass
class _ProgressBuffer:
    reports: deque[tuple[int, str]] = field(default_factory=deque)
    has_ended: Event = field(default_factory=Event)


class _ProgressListener(StreamingQueryListener):
    """Buffers progress reports per query run. Stays registered only while at least one run is monitored."""

    def __init__(self, spark: SparkSession) -> None:
        self._streams = spark.streams
        self._inboxes = {}
        self._lock = Lock()

    def follow(
        self, start_query: Callable[[], StreamingQuery]
    ) -> tuple[StreamingQuery, _ProgressBuffer]:
        """Start and track a query. The lock blocks callbacks until its buffer exists, so no report is missed."""
        with self._lock:
            if not self._inboxes:
                self._streams.addListener(self)
            try:
                query = start_query()
                return query, self._inboxes.setdefault(
                    str(query.runId), _ProgressBuffer()
                )
            finally:
                self._leave_if_idle()

    def forget(self, query: StreamingQuery) -> None:
        """Stop tracking a query and remove its buffer."""
        with self._lock:
            del self._inboxes[str(query.runId)]
            self._leave_if_idle()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no batch progress."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Buffer a batch's progress report. Skip idle reports, which carry the ID of the next batch."""
        if "addBatch" in event.progress.durationMs:
            self._inbox_of(event.progress.runId).reports.append(
                (event.progress.batchId, event.progress.json)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Mark the run as terminated. This event is delivered after all of its progress reports."""
        self._inbox_of(event.runId).has_ended.set()

    def _inbox_of(self, run_id: object) -> _ProgressBuffer:
        with self._lock:
            return self._inboxes.get(str(run_id), _ProgressBuffer())

    def _leave_if_idle(self) -> None:
        if not self._inboxes:
            self._streams.removeListener(self)


class StreamMonitor:
    """Appends streaming query progress to a status table that can be queried with SQL."""

    def __init__(self, spark: SparkSession, path: str, sql_name: str) -> None:
        self._spark = spark
        self._listener = _ProgressListener(spark)
        self.table = BatchTable(spark, path, self._typed([]).schema)
        self.table.register(sql_name)

    def watch(
        self,
        start_query: Callable[[], StreamingQuery],
        flush_interval_seconds: float = 30,
        steer: Callable[[StreamingQuery], None] | None = None,
    ) -> StreamingQuery:
        """Start a query and record each batch once until it terminates. Query failures propagate to the caller.

        Buffered reports are written every ``flush_interval_seconds``. The ``steer`` callback runs twice
        a second and may stop the query.
        """
        query, buffer = self._listener.follow(start_query)
        try:
            next_flush = time.monotonic() + flush_interval_seconds
            while not query.awaitTermination(_POLL_SECONDS):
                if steer:
                    steer(query)
                if time.monotonic() >= next_flush:
                    next_flush = time.monotonic() + flush_interval_seconds
                    self._record(query, buffer)
        finally:
            query.stop()
            buffer.has_ended.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
            self._listener.forget(query)
            self._record(query, buffer)
        return query

    def _record(self, query: StreamingQuery, buffer: _ProgressBuffer) -> None:
        if reports := [buffer.reports.popleft() for _ in range(len(buffer.reports))]:
            self.table.append(
                self._typed(reports).coalesce(1), f"{query.runId}-{reports[0][0]:012d}"
            )

    def _typed(self, reports: list[tuple[int, str]]) -> DataFrame:
        reports_df = create_literal_df(
            self._spark, reports, "report_id bigint, report string"
        )
        return parse_reports(reports_df).drop("report_id")
