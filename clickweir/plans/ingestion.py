"""Batch ingestion, dead-letter replay and backfills from captured archives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from clickweir.functions.times import local_date
from clickweir.operators.routing import EventRouter, letter_identity, split_routed
from clickweir.sources.day_table import DAY_COLUMN, DayTable
from clickweir.sources.event_store import EventStore, materialize_by_route
from clickweir.sources.scratch import materialize
from clickweir.sources.tables import POSITION_KEY


def write_routed_events(
    routed: DataFrame, output_dir: str, batch_name: str = "initial"
) -> EventStore:
    """Append routed events to the store in ``output_dir``; writes are idempotent per batch name."""
    store = EventStore.in_folder(routed, output_dir)
    store.append(routed, batch_name)
    return store


def replay_dead_letters(
    dead_letters: DataFrame,
    router: EventRouter,
    events_path: str,
    remaining_path: str,
    sql_name: str | None = None,
) -> EventStore:
    """Revalidate dead letters, typically against a newer registry, without rereading the log.

    Only the event that a dead letter refers to is replayed, with its original collector timestamp.
    Recovered events are appended to the event table unless already present, so replay is idempotent
    as long as the table retains the events' source positions. If ``sql_name`` is given, they are
    immediately queryable under that name, including any new fields. Events that still fail are
    written as dead letters to ``remaining_path``.
    """
    key_columns = letter_identity(dead_letters)
    routed = materialize_by_route(
        router.route_dead_letters(_deduplicate_dead_letters(dead_letters, key_columns))
    )
    store = EventStore(routed, events_path, remaining_path)
    if sql_name:
        store.events.register(sql_name)
    recovered, rejected = split_routed(routed)
    store.events.append_missing(recovered, key_columns)
    store.dead_letters.append_missing(rejected, key_columns)
    return store


def _deduplicate_dead_letters(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate dead letters, comparing only key columns because each row holds a full message."""
    counts = df.groupBy(struct(key_columns).alias("repeated")).count()
    duplicate_keys = materialize(counts.filter("count > 1").select("repeated"))
    if duplicate_keys.isEmpty():
        return df
    is_duplicate = struct(key_columns) == col("repeated")
    duplicates = df.join(duplicate_keys, is_duplicate, "left_semi")
    return df.join(duplicate_keys, is_duplicate, "left_anti").unionByName(
        duplicates.dropDuplicates(key_columns)
    )


def rebuild_days(
    messages: DataFrame, router: EventRouter, output_dir: str
) -> tuple[DayTable, DayTable]:
    """Rebuild the date-partitioned event and dead-letter tables from archived messages.

    Duplicate messages are dropped. Each local date in the input is overwritten in both tables, even if
    that leaves a partition empty, so pass complete days. Other partitions are unchanged.
    """
    deduplicated = messages.select(*POSITION_KEY, "enqueued_time", "body").distinct()
    dated = deduplicated.withColumn(DAY_COLUMN, local_date("enqueued_time"))
    routed = materialize(router.route_messages(dated, beside=[DAY_COLUMN]))
    days = [day for (day,) in routed.select(DAY_COLUMN).distinct().collect()]

    def rebuild_table(route: str, table_name: str, file_format: str) -> DayTable:
        df = routed.filter(f"{route} IS NOT NULL").select(f"{route}.*", DAY_COLUMN)
        table = DayTable(
            messages.sparkSession, f"{output_dir}/{table_name}", df.schema, file_format
        )
        table.replace_days(df.hint("rebalance", DAY_COLUMN), days)
        return table

    return rebuild_table("good", "events", "parquet"), rebuild_table(
        "bad", "dead_letters", "json"
    )
