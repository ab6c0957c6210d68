"""Persistent storage for the run ledger."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from clickweir.sources.batch_table import BatchTable
from clickweir.sources.tables import SCHEMAS

LOAD_KEY = ["config_id", "environment_name"]
RUN_KEY = [*LOAD_KEY, "run_id"]

_UPDATE_SCHEMA = """
    config_id bigint, environment_name string, run_id bigint, requested_at timestamp,
    request_id bigint, new_status string, records_processed bigint"""


class RunLedger:
    """An append-only log of runs and their status updates. Updates are applied on read.

    Run ids are incremented from a config's history, so only one job may process a config at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._runs = BatchTable(
            spark, f"{path}/runs", StructType.fromDDL(SCHEMAS["run_ledger"])
        )
        self._updates = BatchTable(
            spark, f"{path}/updates", StructType.fromDDL(_UPDATE_SCHEMA)
        )

    def import_history(self, runs_df: DataFrame) -> None:
        """Seed the ledger with the rows of an existing one. Only the first import has an effect."""
        self._runs.append(runs_df.select(self._runs.schema.names), "imported")

    def read(self) -> DataFrame:
        """Return every run with its latest update applied, chosen by request time, then request id."""
        latest_updates_df = _get_latest_updates(self._updates.read(), RUN_KEY)
        update_columns = {
            "last_known_status": "change.new_status",
            "final_records_processed": "change.records_processed",
            "update_timestamp": "change.requested_at",
        }
        return (
            self._runs.read()
            .join(latest_updates_df, RUN_KEY, "left")
            .withColumns(
                {
                    c: expr(f"if(change IS NULL, {c}, {v})")
                    for c, v in update_columns.items()
                }
            )
            .select(self._runs.schema.names)
        )

    def open_runs(self, runs_df: DataFrame, now: datetime) -> DataFrame:
        """Append a ``running`` row for each planned run, and return those rows as stored."""
        running_df = runs_df.select(
            *RUN_KEY,
            "target_table_name",
            col("window_start").alias("start_run_timestamp"),
            col("window_end").alias("end_run_timestamp"),
            lit("running").alias("last_known_status"),
            lit(now).alias("create_timestamp"),
            lit(now).alias("update_timestamp"),
        )
        batch_id = f"opened-{uuid.uuid4().hex}"
        self._runs.append(running_df.to(self._runs.schema), batch_id)
        return self._runs.read_batch(batch_id)

    def close_runs(self, results_df: DataFrame, now: datetime) -> None:
        """Record the final ``status`` and ``records`` count of each run."""
        updates_df = results_df.select(
            *RUN_KEY,
            lit(now).alias("requested_at"),
            col("status").alias("new_status"),
            col("records").alias("records_processed"),
        )
        self._append_updates(updates_df)

    def update_status(self, requests_df: DataFrame) -> None:
        """Apply status requests to every run with a matching config id and run id, in any environment.

        Requests with a null status or no matching run are ignored.
        """
        join_keys = ["config_id", "run_id"]
        updates_df = _get_latest_updates(
            requests_df.filter("new_status IS NOT NULL"), join_keys
        ).select(*join_keys, "change.*")
        existing_runs_df = self._runs.read().select(RUN_KEY).distinct()
        self._append_updates(updates_df.join(existing_runs_df, join_keys))

    def _append_updates(self, updates_df: DataFrame) -> None:
        self._updates.append(
            updates_df.to(self._updates.schema), f"update-{uuid.uuid4().hex}"
        )


def _get_latest_updates(updates_df: DataFrame, keys: list[str]) -> DataFrame:
    update_struct = struct(
        "requested_at", "request_id", "new_status", "records_processed"
    )
    return updates_df.groupBy(keys).agg(F.max(update_struct).alias("change"))
