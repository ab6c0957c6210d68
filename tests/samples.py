"""Builders for small test inputs. All IDs, hosts and payloads in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.operators.payloads import PAYLOAD_SCHEMAS
from clickweir.sources.tables import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def entity(uri: str, **data) -> dict:
    return {"schema": f"iglu:{uri}", "data": data}


def event(
    event_id: str = "e1",
    contexts: list | None = None,
    custom: dict | None = None,
    **keys,
) -> dict:
    """Build the fields of a tracker event. The defaults produce a valid event."""
    nested_fields = {"co": contexts, "ue_pr": custom}
    json_fields = {
        key: json.dumps({"data": value})
        for key, value in nested_fields.items()
        if value is not None
    }
    return {"e": "se", "eid": event_id, **json_fields, **keys}


def body(*events: dict) -> bytes:
    return json.dumps({"schema": PAYLOAD_SCHEMAS[0], "data": events}).encode()


def message(
    offset: int,
    payload: bytes | None,
    timestamp: str = "2024-01-30 10:00:00",
    **columns,
) -> dict:
    """Build a message log row."""
    return {
        "message_offset": offset,
        "sequence_number": offset,
        "event_namespace": "ns",
        "event_hub": "hub",
        "partition_id": 0,
        "enqueued_time": utc(timestamp),
        "body": payload,
        **columns,
    }


def config(config_id: int, **columns) -> dict:
    """Build a daily batch load config that reads from CONNECTION."""
    return {
        "config_id": config_id,
        "group_id": 1,
        "environment_name": "PROD",
        "conn_name": "log",
        "active_flag": "y",
        "run_mode": "batch",
        "run_frequency": "daily",
        "target_table_name": f"target_{config_id}",
        "event_struct_layout": "event_id string, absent int",
        **columns,
    }


CONNECTION = {
    "db_name": "log",
    "env": "PROD",
    "event_namespace": "ns",
    "event_hub": "hub",
}
# Messages on both sides of each daily window boundary (local midnight is 16:00 UTC).
LOG = [
    message(0, body(event("before")), "2024-01-29 15:59:59.999999"),
    message(1, body(event("first"), event("")), "2024-01-29 16:00:00"),
    message(2, body(event("last")), "2024-01-30 15:59:59.999999"),
    message(3, body(event("today")), "2024-01-30 16:00:00"),
    message(4, body(event("elsewhere")), event_namespace="other"),
]


def messages(spark: SparkSession, bodies: Iterable[bytes | None]) -> DataFrame:
    """Create a message log DataFrame with one row per body and sequential offsets."""
    return table(
        spark,
        "hub_messages",
        [message(offset, payload) for offset, payload in enumerate(bodies)],
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_table(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table under `folder` as a new Parquet file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(folder: str, table_name: str) -> list[dict]:
    return parquet.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_files(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_files(root: str | Path) -> dict[str, bytes]:
    folder = Path(str(root).removeprefix("file:"))
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
