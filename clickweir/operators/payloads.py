"""Parse message bodies into one row per tracker event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index

from clickweir.functions.json_values import parse_json_sql
from clickweir.functions.sql_text import let_sql, literals, matches_sql, struct_sql
from clickweir.functions.text import join_sorted_distinct
from clickweir.functions.tracker import (
    PARAMS_TYPE,
    invalid_keys_sql,
    tracker_columns_sql,
)
from clickweir.operators.projection import to_select_exprs, with_computed_once

# Supported payload envelope schemas.
PAYLOAD_SCHEMAS = (
    "iglu:org.example.tracker/payload_data/jsonschema/1-0-3",
    "iglu:org.example.tracker/payload_data/jsonschema/1-0-4",
)

# Sentinel event_index for the single row that represents a malformed message.
WHOLE_MESSAGE_INDEX = -1

# Matches the schema_of_variant output for an object with only string values.
_STRING_OBJECT_PATTERN = r"OBJECT<(?:(?:\w++|(?:`[^`]*+`)++): STRING(?:, )?)*+>"


def payload_sql(body: str, event_type: str = PARAMS_TYPE) -> str:
    """Build SQL that parses a body into its ``schema`` and ``data`` events, or null if malformed.

    A valid body is UTF-8 JSON in a supported envelope whose data is a non-empty array of objects with
    only string values. The body is parsed once, as a variant, which is strict and preserves types.
    """
    is_valid = f"""envelope.schema IN ({literals(PAYLOAD_SCHEMAS)})
        AND array_size(envelope.data) > 0
        AND forall(envelope.data, event -> {matches_sql("schema_of_variant(event)", _STRING_OBJECT_PATTERN)})"""
    events = f"transform(envelope.data, event -> try_cast(event AS {event_type}))"
    payload = struct_sql({"schema": "envelope.schema", "data": events})
    parsed = parse_json_sql("text", "struct<schema: string, data: array<variant>>")
    envelope = let_sql("text", f"try_validate_utf8(cast({body} AS string))", parsed)
    return let_sql("envelope", envelope, f"if({is_valid}, {payload}, NULL)")


def indexed_events_sql(events: str) -> str:
    """Build SQL that maps events to ``(event_index, params)``; a null array gives one entry with null params."""
    entry = f"named_struct('event_index', if(params IS NULL, {WHOLE_MESSAGE_INDEX}, i), 'params', params)"
    return f"transform(coalesce({events}, array(NULL)), (params, i) -> {entry})"


def message_events_sql() -> str:
    """Build SQL for the indexed events in ``body``; ``params`` has a field for each known key."""
    return indexed_events_sql(payload_sql("body") + ".data")


def explode_payloads(messages: DataFrame) -> DataFrame:
    """Explode messages into events with ``event_index`` and ``params``; a malformed message yields one row."""
    return messages.selectExpr("*", f"inline({message_events_sql()})")


def explode_raw_payloads(messages: DataFrame) -> DataFrame:
    """Like ``explode_payloads``, but add ``payload_version`` and keep all keys, known or not, in a map."""
    parsed = with_computed_once(
        messages, payload=expr(payload_sql("body", "map<string, string>"))
    )
    versioned = parsed.withColumn(
        "payload_version", substring_index("payload.schema", "/", -1)
    )
    return versioned.selectExpr(
        "*", f"inline({indexed_events_sql('payload.data')})"
    ).drop("payload")


def with_tracker_columns(events: DataFrame) -> DataFrame:
    """Add typed tracker columns parsed from ``params``."""
    return events.selectExpr("*", *to_select_exprs(tracker_columns_sql("params")))


def with_invalid_keys(events: DataFrame) -> DataFrame:
    """Add ``invalid_keys``, listing the ``params`` keys that are malformed, or required but missing."""
    return events.withColumn(
        "invalid_keys", join_sorted_distinct(expr(invalid_keys_sql("params")))
    )
