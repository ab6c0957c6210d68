"""Validation of tracker events.

Every step is a per-row expression with no shuffle or Python UDF, and works on both batch and
streaming DataFrames. A *validated event* has its typed tracker columns, its entities and
``errors``, an array of ``(code, message)`` that is empty if and only if the event is good.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, size

from clickweir.functions.json_values import may_contain_word_sql
from clickweir.functions.sql_text import let_sql, literal, struct_sql
from clickweir.functions.text import join_sorted_distinct
from clickweir.functions.times import truncate_to_second
from clickweir.functions.tracker import invalid_keys_sql
from clickweir.operators.entities import (
    SCHEMA_NOT_FOUND,
    SCHEMA_VIOLATION,
    VALID,
    contexts_sql,
    custom_events_sql,
    explode_entities,
    first_field_sql,
    prune_registry,
    validation_result_sql,
)
from clickweir.operators.payloads import (
    explode_payloads,
    message_events_sql,
    with_tracker_columns,
)
from clickweir.sources.registry import Registry

MALFORMED_PAYLOAD = "malformed_payload"
INVALID_FIELD = "invalid_field"
ERROR_CODES = (INVALID_FIELD, MALFORMED_PAYLOAD, SCHEMA_NOT_FOUND, SCHEMA_VIOLATION)

# Name of the custom event that records a screen view.
SCREEN_VIEW = "screen_view"

# A transform that adds columns to validated events. The added columns are stored in the event table.
Enrichment = Callable[[DataFrame], DataFrame]


def error_sql(code: str, message: str) -> str:
    """Build SQL for an error array with one constant entry."""
    return (
        f"array(named_struct('code', {literal(code)}, 'message', {literal(message)}))"
    )


def _key_errors_sql(event: str) -> str:
    entity_key_checks = f"if({event}.contexts IS NULL, 'co', NULL), if({event}.custom_events IS NULL, 'ue_pr', NULL)"
    invalid_keys = (
        f"concat_ws(',', {invalid_keys_sql(f'{event}.params')}, {entity_key_checks})"
    )
    error = f"named_struct('code', '{INVALID_FIELD}', 'message', 'missing or ill-formed: ' || invalid)"
    return let_sql(
        "invalid", invalid_keys, f"if(invalid = '', array(), array({error}))"
    )


def _entity_errors_sql(event: str, registry: Registry) -> str:
    errors = let_sql(
        "verdict",
        validation_result_sql("entity.schema", "entity.data", registry),
        f"""if(verdict.outcome = '{VALID}', array(), array(named_struct(
                'code', verdict.outcome,
                'message', concat_ws(' ', entity.schema, sort_array(verdict.failed_fields)))))""",
    )
    entities = f"coalesce({event}.contexts, array()) || coalesce({event}.custom_events, array())"
    return f"flatten(transform({entities}, entity -> {errors}))"


def _errors_sql(event: str, registry: Registry) -> str:
    malformed_error = error_sql(
        MALFORMED_PAYLOAD, "no tracker events can be read from the record"
    )
    validation_errors = (
        f"{_key_errors_sql(event)} || {_entity_errors_sql(event, registry)}"
    )
    return f"if({event}.params IS NULL, {malformed_error}, {validation_errors})"


def validate_events(
    records: DataFrame,
    events_sql: str,
    raw_column: str,
    registry: Registry,
    etl_time: datetime | None = None,
) -> DataFrame:
    """Validate each record's indexed events and return one row per event. Checks do not short-circuit.

    ``raw_column`` names the column holding the raw record. Events are validated before they are exploded, so
    only bad events get a copy of it and the cost per event does not grow with message size. This also stops
    Catalyst from re-evaluating the checks in a downstream filter, and keeps ``etl_tstamp`` (the batch time
    by default) out of generated code, which would otherwise be recompiled for each batch.
    """
    event_fields = {
        "event_index": "numbered.event_index",
        "params": "numbered.params",
        "contexts": contexts_sql("numbered.params"),
        "custom_events": custom_events_sql("numbered.params"),
    }
    result_fields = {
        "errors": "errors",
        "etl_tstamp": (
            f"TIMESTAMP '{etl_time.astimezone(UTC)}'"
            if etl_time
            else "current_timestamp()"
        ),
        raw_column: f"if(size(errors) > 0, {raw_column}, NULL)",
    }
    parsed = f"transform({events_sql}, numbered -> {struct_sql(event_fields)})"
    row = struct_sql({name: f"event.{name}" for name in event_fields} | result_fields)
    validated = f"transform({parsed}, event -> {let_sql('errors', _errors_sql('event', registry), row)})"
    exploded = records.selectExpr(f"* EXCEPT ({raw_column})", f"inline({validated})")
    return with_tracker_columns(exploded).drop("params")


def with_collector_time(messages: DataFrame) -> DataFrame:
    """Add ``collector_tstamp``, the message's enqueued time truncated to the second."""
    return messages.withColumn("collector_tstamp", truncate_to_second("enqueued_time"))


def select_schemas_for_messages(messages: DataFrame, registry: Registry) -> Registry:
    """Prune the registry to the schemas needed to validate the messages."""
    return prune_registry(
        registry, lambda: explode_entities(explode_payloads(messages))
    )


def validate_messages(
    messages: DataFrame,
    registry: Registry,
    etl_time: datetime | None = None,
    custom_event: str | None = None,
) -> DataFrame:
    """Parse log messages into validated events. A malformed message yields one bad event.

    If ``custom_event`` is given, events that cannot contain a custom event of that name are dropped before
    their entities are parsed. This prefilter allows false positives, so the caller must still filter the result.
    """
    events = message_events_sql()
    if custom_event:
        events = f"filter({events}, e -> {may_contain_word_sql('e.params.ue_pr', custom_event)})"
    return validate_events(
        with_collector_time(messages), events, "body", registry, etl_time
    )


def is_good() -> Column:
    """Return a predicate that matches validated events with no errors."""
    return size("errors") == 0


def error_codes() -> Column:
    """Return the distinct codes in ``errors`` as a sorted, comma-separated string."""
    return join_sorted_distinct("errors.code")


def with_visit_columns(events: DataFrame) -> DataFrame:
    """Enrich events with the session ID, screen name and OS type extracted from their entities."""
    sources = {
        "client_session_id": (
            "contexts",
            "org.example.tracker/client_session",
            "sessionId",
        ),
        "screen_name": ("custom_events", f"org.example.tracker/{SCREEN_VIEW}", "name"),
        "os_type": ("contexts", "org.example.tracker/mobile_context", "osType"),
    }
    return events.withColumns(
        {name: expr(first_field_sql(*source)) for name, source in sources.items()}
    )
