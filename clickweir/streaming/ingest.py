"""Continuous ingestion and archiving of the message log."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickweir.operators.flatten import good_flat_events
from clickweir.operators.merges import HUB_EVENT_KEY, first_arrivals
from clickweir.operators.routing import EventRouter
from clickweir.sources.archive import MessageArchive
from clickweir.sources.event_store import EventStore
from clickweir.sources.registry import Registry
from clickweir.sources.storage import create_empty_df
from clickweir.sources.tables import EVENT_POSITION_KEY
from clickweir.streaming.runner import (
    LiveTable,
    get_batch_name,
    start_foreach_batch,
    create_result_table,
)


@dataclass(frozen=True)
class Ingestion:
    """A running ingestion query with its event and dead-letter tables."""

    query: StreamingQuery
    store: EventStore

    def finished(self) -> EventStore:
        """Wait for the query to terminate and return its event store."""
        self.query.awaitTermination()
        return self.store


def start_ingest(
    messages: DataFrame,
    router: EventRouter,
    folder: str,
    sql_name: str | None = None,
    interval: str | None = None,
) -> Ingestion:
    """Append valid events from a message stream to an event table and the rest to a dead-letter table.

    Each event is written exactly once, to only one of the two tables, even across restarts.
    """
    store = EventStore.in_folder(router.no_messages(messages.sparkSession), folder)
    if sql_name:
        store.events.register(sql_name)
    return start_routing_to_store(messages, router, store, folder, interval)


def start_routing_to_store(
    messages: DataFrame,
    router: EventRouter,
    store: EventStore,
    folder: str,
    interval: str | None = None,
) -> Ingestion:
    """Route each micro-batch of messages into an event store, which other streams may share."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            router.route_messages(batch_df), get_batch_name(batch_df, batch_id)
        )

    return Ingestion(
        start_foreach_batch(messages, append_batch, folder, interval), store
    )


def start_deduplicated_ingest(
    messages: DataFrame, registry: Registry, folder: str, interval: str | None = None
) -> LiveTable:
    """Deduplicate flattened events by hub and event ID, keeping the first however late duplicates arrive."""
    extract_events = partial(
        good_flat_events, registry=registry, keep=[*EVENT_POSITION_KEY, "enqueued_time"]
    )
    table = create_result_table(
        extract_events(create_empty_df(messages.sparkSession, messages.schema)),
        HUB_EVENT_KEY,
        folder,
        first_arrivals,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(extract_events(batch_df).select(table.schema.names), batch_id)

    return LiveTable(
        start_foreach_batch(messages, merge_batch, folder, interval), table
    )


def start_archiving(
    messages: DataFrame,
    archive: MessageArchive,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive a stream of raw messages without creating duplicates on restart."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append(batch_df, get_batch_name(batch_df, batch_id))

    return start_foreach_batch(messages, append_batch, folder, interval)
