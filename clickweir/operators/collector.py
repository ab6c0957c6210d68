"""Collector records: raw HTTP hits received by the collector, and log messages wrapped in the same format."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickweir.functions.sql_text import let_sql, literal
from clickweir.functions.text import is_non_blank
from clickweir.functions.thrift import decode_record, encode_record, cast_record
from clickweir.functions.tracker import PARAMS_TYPE
from clickweir.functions.urls import query_params_sql
from clickweir.operators.enrich import validate_events, error_sql
from clickweir.operators.payloads import (
    WHOLE_MESSAGE_INDEX,
    indexed_events_sql,
    payload_sql,
)
from clickweir.operators.projection import to_select_exprs, with_computed_once
from clickweir.sources.registry import Registry

CORRUPT_RECORD = "corrupt_record"

# Constant record fields shared by all wrapped log messages.
WRAPPER_FIELDS = {
    "encoding": "UTF-8",
    "collector": "EventHub",
    "request_path": "/org.example.tracker/tp2",
    "content_type": "application/json",
    "record_schema": "iglu:org.example.tracker/CollectorPayload/thrift/1-0-0",
}


def wrap_messages(messages: DataFrame) -> DataFrame:
    """Add the collector record fields to each log message."""
    fields = {name: literal(value) for name, value in WRAPPER_FIELDS.items()}
    fields["timestamp_ms"] = "unix_seconds(enqueued_time) * 1000"
    return messages.selectExpr("*", *to_select_exprs(fields))


def encode_records(records: DataFrame) -> DataFrame:
    """Add a ``line`` column with each record serialized as base64-encoded Thrift."""
    return records.withColumn("line", encode_record(records.columns))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each ``line`` into its record fields, and add ``collector_tstamp`` and ``is_corrupt``."""
    decoded = with_computed_once(lines, raw=decode_record("line"))
    decoded = with_computed_once(decoded, record=cast_record("raw")).drop("raw")
    return decoded.selectExpr(
        "*",
        "record.*",
        "timestamp_millis(record.timestamp_ms) AS collector_tstamp",
        "record IS NULL AS is_corrupt",
    ).drop("record")


def extract_web_hits(records: DataFrame) -> DataFrame:
    """Filter to records with a query string and add ``query_params``, which is null if decoding fails."""
    hits = records.filter(is_non_blank("querystring"))
    return with_computed_once(hits, query_params=expr(query_params_sql("querystring")))


def validate_collector_lines(
    lines: DataFrame,
    registry: Registry,
    etl_time: datetime | None = None,
    index_column: str | None = None,
) -> DataFrame:
    """Decode each line and validate the event in its query string or, if it has none, the events in its body.

    A corrupt line produces one bad event with the ``CORRUPT_RECORD`` error code. If given, ``index_column``
    names a column with the index of the single event to select from each line.
    """
    hit_json_sql = "'[' || to_json(map_from_arrays(hit.name, hit.value)) || ']'"
    hit_sql = let_sql(
        "hit",
        query_params_sql("querystring"),
        f"from_json({hit_json_sql}, 'array<{PARAMS_TYPE}>')",
    )
    events_sql = indexed_events_sql(
        f"if(querystring != '', {hit_sql}, {payload_sql('body')}.data)"
    )
    if index_column:
        is_selected = f"e.event_index = {index_column} OR {WHOLE_MESSAGE_INDEX} IN (e.event_index, {index_column})"
        events_sql = f"filter({events_sql}, e -> {is_selected})"
    corrupt_error_sql = error_sql(
        CORRUPT_RECORD, "the line holds no whole collector record"
    )
    validated_events = validate_events(
        decode_lines(lines), events_sql, "line", registry, etl_time
    )
    return validated_events.withColumn(
        "errors", expr(f"if(is_corrupt, {corrupt_error_sql}, errors)")
    )
