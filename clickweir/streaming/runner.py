"""Helpers for starting streaming queries that keep a stored table up to date.

Every job takes a ``folder`` for its checkpoint and tables, and a trigger ``interval`` such as
``"1 minute"``. Without an interval, the job processes all available data and stops. Restarting it
with the same folder resumes from the checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickweir.sources.keyed_table import KeyedTable, VersionedRows
from clickweir.sources.scratch import scratch_scope
from clickweir.sources.storage import exists


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table it maintains. ``present`` optionally transforms the table on read."""

    query: StreamingQuery
    table: KeyedTable
    present: Callable[[DataFrame], DataFrame] | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.present(self.table.read()) if self.present else self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent for retries.

    Scratch tables created by ``write_batch`` are removed when it returns.
    """

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across retries and unique across streaming queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:012d}"


def create_result_table(
    df: DataFrame,
    key_columns: list[str],
    folder: str,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> KeyedTable:
    """Return the job's result table under ``folder``, with the schema of ``df``."""
    spark, path = df.sparkSession, f"{folder}/table"
    if exists(spark, path) and not exists(spark, f"{folder}/checkpoint"):
        # Batch IDs would restart from zero, and the table would treat new batches as retries.
        raise FileNotFoundError(f"{folder} has a table but has lost its checkpoint")
    return KeyedTable(spark, path, df.schema, key_columns, combine)


def start_merging(
    updates: DataFrame, table: KeyedTable, folder: str, interval: str | None = None
) -> LiveTable:
    """Merge each micro-batch into a table with one row per key, without reading that table.

    Use this when key cardinality grows with the data and would be too large for a state store.
    """
    return LiveTable(start_foreach_batch(updates, table.merge, folder, interval), table)


def start_upserting(
    aggregated_df: DataFrame,
    key_columns: list[str],
    folder: str,
    interval: str | None = None,
    delete_condition: Column | None = None,
) -> LiveTable:
    """Upsert the groups of a streaming aggregation as they change."""
    table = create_result_table(aggregated_df, key_columns, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id, delete_condition):
            _advance_state_store(batch_df)

    return LiveTable(
        start_foreach_batch(aggregated_df, upsert_batch, folder, interval, "update"),
        table,
    )


def _advance_state_store(batch_df: DataFrame) -> None:
    """Force evaluation of an already written batch, since the state store only commits evaluated batches."""
    batch_df.write.format("noop").mode("append").save()


class StreamHistory:
    """Stores all rows of a stream so that results can be recomputed for arbitrarily late data.

    Rows are stored in arrival order, so filtering on an integer timestamp skips older files.
    """

    def __init__(self, stream_df: DataFrame, folder: str) -> None:
        self._rows = VersionedRows(
            stream_df.sparkSession, f"{folder}/history", stream_df.schema
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store a micro-batch, then return its rows and the rows of all earlier batches."""
        if not self._rows.add(batch_df, batch_id):
            _advance_state_store(batch_df)
        return self._rows.version(batch_id), self._rows.before(batch_id)
