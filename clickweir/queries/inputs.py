"""Input loaders shared across jobs."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.times import LOCAL_ZONE
from clickweir.operators.bookkeeping import ControlTables, LoadSettings
from clickweir.operators.enrich import validate_messages, select_schemas_for_messages
from clickweir.sources.registry import Registry, load_registry
from clickweir.sources.scratch import scratch_folder
from clickweir.sources.tables import read_table
from clickweir.sources.warehouse import Warehouse

# Snapshot timestamp of the control tables. Jobs use it as the current time by default.
AS_OF = datetime(2024, 1, 31, 9, tzinfo=LOCAL_ZONE)


def registry(spark: SparkSession, folder: str) -> Registry:
    """Load the resolved schemas from the folder's schema registry table."""
    return load_registry(read_table(spark, folder, "schema_registry"))


def read_messages_for_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the message log for jobs that parse message bodies."""
    return read_table(spark, folder, "hub_messages", spread=True)


def load_registry_for_messages(messages: DataFrame, folder: str) -> Registry:
    """Return the subset of the folder's schemas needed to validate the messages."""
    return select_schemas_for_messages(
        messages, registry(messages.sparkSession, folder)
    )


def load_validated_events(
    spark: SparkSession, folder: str, table_name: str = "hub_messages"
) -> DataFrame:
    """Return every event in a message log with its validation errors."""
    messages = read_table(spark, folder, table_name, spread=True)
    return validate_messages(messages, load_registry_for_messages(messages, folder))


def landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the existing event table."""
    return read_table(spark, folder, "landed_events")


def load_control_tables(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> ControlTables:
    """Read the folder's load configs, connection configs and run ledger."""
    table_names = ("load_configs", "connection_configs", "run_ledger")
    return ControlTables(
        *(read_table(spark, folder, name) for name in table_names), now
    )


def load_settings(spark: SparkSession, folder: str) -> LoadSettings:
    """Read the folder's load configs, connection configs and schema registry."""
    configs, connections = (
        read_table(spark, folder, name)
        for name in ("load_configs", "connection_configs")
    )
    return LoadSettings(configs, connections, registry(spark, folder))


def create_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create an empty warehouse and seed its ledger from the folder's run ledger."""
    warehouse = Warehouse(
        spark, scratch_folder(spark, "warehouse"), f"clickweir_{uuid.uuid4().hex}_"
    )
    warehouse.ledger.import_history(read_table(spark, folder, "run_ledger"))
    return warehouse
