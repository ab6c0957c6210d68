"""Register and inspect external tables in the Spark SQL catalog."""

import re
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickweir.functions.schema_types import widen_type
from clickweir.functions.sql_text import identifier, literal
from clickweir.sources.storage import make_folder, qualify_path

# Streams that share a target may register it concurrently from separate threads.
_CATALOG_LOCK = threading.Lock()
_LOCATION = re.compile(r"^\s*Location: (.*)$", re.MULTILINE)
_THREADS = 8
_STATEMENTS_PER_BATCH = 64


class TableFolder(NamedTuple):
    """An existing Parquet folder with its fully qualified path and partition values."""

    name: str
    path: str
    schema: StructType
    partitions: tuple[str, ...]


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table. Tables with equal ``columns`` have the same schema."""

    name: str
    location: str | None
    columns: str
    is_partitioned_parquet: bool


def table_identifier(name: str) -> str:
    """Quote ``table`` or ``database.table``."""
    return ".".join(identifier(part) for part in name.split("."))


def create_unique_database(spark: SparkSession, folder: str) -> str:
    """Create a uniquely named database located at ``folder`` and return its name."""
    name = f"clickweir_{uuid.uuid4().hex}"
    create_database(spark, name, folder)
    return name


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist."""
    with _CATALOG_LOCK:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {literal(qualify_path(spark, folder))}"
        )


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_column: str
) -> None:
    """Register a partitioned Parquet folder as a table, or add new columns and nested fields if it exists.

    Raises ValueError if the table is already registered at a different location.
    """
    table = table_identifier(name)
    path = qualify_path(spark, path)
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(table):
            _require_location(spark, table, path)
            _add_new_fields(spark, table, schema, partition_column)
            return
        make_folder(spark, path)
        _create_table(spark, table, path, schema, partition_column)


def register_tables(
    spark: SparkSession,
    database: str,
    folders: Sequence[TableFolder],
    partition_column: str,
) -> None:
    """Bulk-register folders in one database as ``register_table`` does, and add their partitions.

    Spark plans a scan of every table it creates or repairs. To avoid that cost, only the first new table with
    a given schema is created explicitly, and the rest copy its definition with ``CREATE TABLE LIKE``.
    """

    def get_qualified_name(folder: TableFolder) -> str:
        return f"{identifier(database)}.{identifier(folder.name)}"

    with _CATALOG_LOCK:
        existing_tables = {
            entry.name: entry
            for entry in iter_catalog_entries(
                spark, database, [f.name for f in folders]
            )
        }
        templates = {}
        create_like_statements = []
        compatible_schemas = set()
        for folder in folders:
            table, schema_json = get_qualified_name(folder), folder.schema.json()
            if entry := existing_tables.get(folder.name):
                if entry.location != folder.path:
                    _require_location(spark, table, folder.path)
                if (entry.columns, schema_json) not in compatible_schemas:
                    if not _add_new_fields(
                        spark, table, folder.schema, partition_column
                    ):
                        compatible_schemas.add((entry.columns, schema_json))
            elif template := templates.get(schema_json):
                create_like_statements.append(
                    f"CREATE TABLE IF NOT EXISTS {table} LIKE {template} LOCATION {literal(folder.path)}"
                )
            else:
                _create_table(
                    spark, table, folder.path, folder.schema, partition_column
                )
                templates[schema_json] = table
        _execute_statements(spark, create_like_statements)
    _add_partitions(spark, database, folders, partition_column)
    _execute_statements(
        spark,
        (
            f"REFRESH TABLE {get_qualified_name(folder)}"
            for folder in folders
            if folder.name in existing_tables
        ),
    )


def iter_catalog_entries(
    spark: SparkSession, database: str, names: Iterable[str] | None = None
) -> Iterator[CatalogEntry]:
    """Yield the catalog entries of a database's tables, optionally filtered by ``names``.

    Metadata is fetched in batches, grouped by the last character of the table name.
    """
    table_rows = spark.sql(f"SHOW TABLES IN {identifier(database)}").collect()
    selected_names = {row.tableName for row in table_rows if not row.isTemporary}
    if names is not None:
        selected_names.intersection_update(names)
    for suffix in sorted({name[-1] for name in selected_names}):
        for row in spark.sql(
            f"SHOW TABLE EXTENDED IN {identifier(database)} LIKE {literal('*' + suffix)}"
        ).collect():
            if row.tableName in selected_names and not row.isTemporary:
                metadata, _, columns = row.information.partition("\nSchema: ")
                location_match = _LOCATION.search(metadata)
                is_partitioned_parquet = {
                    "Provider: parquet",
                    "Partition Provider: Catalog",
                } <= set(metadata.split("\n"))
                yield CatalogEntry(
                    row.tableName,
                    location_match and location_match[1],
                    columns,
                    is_partitioned_parquet,
                )


def with_partition_folders(
    spark: SparkSession, database: str, entries: Iterable[CatalogEntry]
) -> Iterator[tuple[CatalogEntry, list[str]]]:
    """Yield each entry with its partition locations, or an empty list if it is not a partitioned Parquet table."""
    list_partitions = (
        spark._jsparkSession.sharedState().externalCatalog().listPartitions
    )
    no_filter = getattr(spark._jvm, "scala.Option").empty()
    for entry in entries:
        if entry.is_partitioned_parquet:
            yield entry, _LOCATION.findall(
                list_partitions(database.lower(), entry.name, no_filter).mkString("\n")
            )
        else:
            yield entry, []


def _execute_statements(spark: SparkSession, statements: Iterable[str]) -> None:
    def execute_batch(batch: Sequence[str]) -> None:
        for statement in batch:
            spark.sql(statement)

    with ThreadPoolExecutor(_THREADS) as pool:
        list(pool.map(execute_batch, batched(statements, _STATEMENTS_PER_BATCH)))


def _create_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_column: str,
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY ({identifier(partition_column)}) LOCATION {literal(path)}"
    )


def _add_partitions(
    spark: SparkSession,
    database: str,
    folders: Iterable[TableFolder],
    partition_column: str,
) -> None:
    # Call the catalog directly: ALTER TABLE ADD PARTITION makes the same call but also plans a table scan.
    package = "org.apache.spark.sql.catalyst.catalog"
    python_utils = spark._jvm.PythonUtils
    create_partitions = (
        spark._jsparkSession.sharedState().externalCatalog().createPartitions
    )
    partition_class = getattr(spark._jvm, f"{package}.CatalogTablePartition")
    no_statistics = getattr(spark._jvm, "scala.Option").empty()
    now_ms = time.time_ns() // 10**6
    default_storage = getattr(spark._jvm, f"{package}.CatalogStorageFormat").empty()

    @cache
    def build_partition(value: str) -> JavaObject:
        spec = python_utils.toScalaMap({partition_column: value})
        parameters = python_utils.toScalaMap({})
        return partition_class(
            spec, default_storage, parameters, now_ms, -1, no_statistics
        )

    @cache
    def build_partition_seq(values: tuple[str, ...]) -> JavaObject:
        return python_utils.toSeq([build_partition(value) for value in values])

    for folder in folders:
        if folder.partitions:
            create_partitions(
                database.lower(),
                folder.name,
                build_partition_seq(folder.partitions),
                True,
            )


def _require_location(spark: SparkSession, table: str, expected_path: str) -> None:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    location = [row.data_type for row in details if row.col_name == "Location"][-1]
    if urlsplit(unquote(location)) != urlsplit(unquote(expected_path)):
        raise ValueError(
            f"table {table} is registered at {location}, not {expected_path}"
        )


def _add_new_fields(
    spark: SparkSession, table: str, schema: StructType, partition_column: str
) -> bool:
    """Add missing fields to the table and return whether its schema changed."""
    current_schema, incoming_schema = (
        StructType(
            [field for field in fields.toNullable() if field.name != partition_column]
        )
        for fields in (spark.table(table).schema, schema)
    )
    if (merged_schema := widen_type(current_schema, incoming_schema)) != current_schema:
        # SQL can only add top-level columns to a Parquet table, but the catalog API accepts any wider schema.
        session_state = spark._jsparkSession.sessionState()
        table_id = session_state.sqlParser().parseTableIdentifier(table)
        session_state.catalog().alterTableDataSchema(
            table_id, spark._jsparkSession.parseDataType(merged_schema.json())
        )
        spark.catalog.refreshTable(table)
    return merged_schema != current_schema
