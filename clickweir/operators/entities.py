"""Parsing and validation of self-describing entities: an event's contexts and custom event.

An entity is a struct of ``schema`` (its schema URI) and ``data`` (a variant holding an object).
"""

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from clickweir.functions.json_schema import (
    get_declared_types,
    failed_fields_sql,
    violates_sql,
)
from clickweir.functions.json_values import as_object_sql, has_type_sql, parse_json_sql
from clickweir.functions.sql_text import let_sql, literal, literals, matches_sql
from clickweir.sources.registry import Registry
from clickweir.sources.storage import create_literal_df

_NAME_PATTERN = r"([A-Za-z0-9._-]+)"
_NUMBER_PATTERN = r"([0-9]{1,9})"
SCHEMA_URI_PATTERN = f"iglu:{_NAME_PATTERN}/{_NAME_PATTERN}/{_NAME_PATTERN}/{_NUMBER_PATTERN}-{_NUMBER_PATTERN}-{_NUMBER_PATTERN}"
# The capture groups of SCHEMA_URI_PATTERN, in order, with their types.
URI_PARTS = {
    "vendor": "string",
    "entity_name": "string",
    "schema_format": "string",
    "model": "int",
    "revision": "int",
    "addition": "int",
}

VALID = "valid"
SCHEMA_NOT_FOUND = "schema_not_found"
SCHEMA_VIOLATION = "schema_violation"

_ENTITY_TYPE = "struct<schema: string, data: variant>"
# Up to this many schemas, compiling them all is cheaper than scanning the input for the ones in use.
_SCHEMA_PRUNING_THRESHOLD = 64


def contexts_sql(params: str) -> str:
    """Build SQL for an event's contexts array: empty if the key is absent, null if any part is malformed."""
    parsed = parse_json_sql(f"{params}.co", f"struct<data: array<{_ENTITY_TYPE}>>")
    return _well_formed_sql(f"{params}.co", f"{parsed}.data")


def custom_events_sql(params: str) -> str:
    """Build SQL for the custom event like ``contexts_sql``, as an array of at most one entity."""
    parsed = parse_json_sql(f"{params}.ue_pr", f"struct<data: {_ENTITY_TYPE}>")
    return _well_formed_sql(f"{params}.ue_pr", f"array({parsed}.data)")


def _well_formed_sql(raw_json: str, entities: str) -> str:
    is_entity = f"{has_type_sql('e.data', 'object')} AND {matches_sql('e.schema', SCHEMA_URI_PATTERN)}"
    validated = let_sql(
        "sent", entities, f"if(forall(sent, e -> {is_entity}), sent, NULL)"
    )
    return f"if({raw_json} != '', {validated}, array())"


def explode_entities(events: DataFrame) -> DataFrame:
    """Return one row per entity, with ``source_key``, ``entity_index``, ``schema_uri`` and ``data``."""
    entity_arrays = [
        f"""transform(coalesce({entities}, array()), (e, i) -> named_struct(
                'source_key', '{key}', 'entity_index', i, 'schema_uri', e.schema, 'data', e.data))"""
        for key, entities in (
            ("co", contexts_sql("params")),
            ("ue_pr", custom_events_sql("params")),
        )
    ]
    return events.selectExpr("*", f"inline(concat({', '.join(entity_arrays)}))").drop(
        "params"
    )


def with_uri_parts(df: DataFrame) -> DataFrame:
    """Split a well-formed ``schema_uri`` into vendor, name, format and version numbers."""
    return df.withColumns(
        {
            name: regexp_extract("schema_uri", SCHEMA_URI_PATTERN, group).try_cast(
                data_type
            )
            for group, (name, data_type) in enumerate(URI_PARTS.items(), start=1)
        }
    )


def entity_type(uri: str) -> str | None:
    """Return the column-name suffix for a URI's vendor, name and model, or None if the URI is malformed."""
    if match := re.fullmatch(SCHEMA_URI_PATTERN, uri):
        vendor, name, _, model, _, _ = match.groups()
        return re.sub("[^a-z0-9]", "_", f"{vendor}_{name}_{int(model)}".lower())
    return None


def prune_registry(
    registry: Registry, get_entities: Callable[[], DataFrame]
) -> Registry:
    """Return the schemas needed to validate the entities with the same results as the full registry.

    Schemas compile to expressions, so a large registry is pruned to all versions of the types present in
    the input, at the cost of one extra scan.
    """
    if (
        len(registry) <= _SCHEMA_PRUNING_THRESHOLD
        or (entities := get_entities()).isStreaming
    ):
        return registry
    uri_types = [(uri, entity_type(uri)) for uri in registry]
    registered = create_literal_df(
        entities.sparkSession, uri_types, "schema_uri string, type string"
    )
    used_types = {
        row.type
        for row in registered.join(
            entities.select("schema_uri").distinct(), "schema_uri"
        ).collect()
    }
    return {
        uri: registry[uri] for uri, type_name in uri_types if type_name in used_types
    }


def validation_result_sql(uri: str, data: str, registry: Registry) -> str:
    """Build SQL that validates data against a URI's schema, yielding a struct of ``outcome`` and ``failed_fields``."""
    uris_by_result_sql = defaultdict(list)
    for schema_uri, schema in registry.items():
        uris_by_result_sql[_schema_validation_sql(data, schema)].append(schema_uri)
    cases = " ".join(
        f"WHEN {uri} IN ({literals(uris)}) THEN {result_sql}"
        for result_sql, uris in uris_by_result_sql.items()
    )
    no_fields = "cast(array() AS array<string>)"
    not_found = (
        f"named_struct('outcome', '{SCHEMA_NOT_FOUND}', 'failed_fields', {no_fields})"
    )
    return f"CASE {cases} ELSE {not_found} END" if cases else not_found


def _schema_validation_sql(data: str, schema: dict) -> str:
    # The top-level "type" and "enum" keywords can reject the object even if no individual field fails.
    violations = ["size(failed) > 0"]
    if "object" not in (get_declared_types(schema) or ["object"]):
        violations.append("true")
    if "enum" in schema:
        violations.append(violates_sql(data, {"enum": schema["enum"]}))
    outcome = f"if({' OR '.join(violations)}, '{SCHEMA_VIOLATION}', '{VALID}')"
    result_sql = f"named_struct('outcome', {outcome}, 'failed_fields', failed)"
    return let_sql("failed", failed_fields_sql(as_object_sql(data), schema), result_sql)


def validate_entities(entities: DataFrame, registry: Registry) -> DataFrame:
    """Add ``outcome`` and ``failed_fields`` to the output of ``explode_entities``."""
    return entities.selectExpr(
        "*", f"inline(array({validation_result_sql('schema_uri', 'data', registry)}))"
    )


def first_field_sql(entities: str, entity_type: str, field: str) -> str:
    """Build SQL that extracts a field as a string from the first ``vendor/name`` entity of any version."""
    prefix = literal(f"iglu:{entity_type}/")
    first_entity = f"get(filter({entities}, e -> startswith(e.schema, {prefix})), 0)"
    return f"try_variant_get({first_entity}.data, {literal('$.' + field)}, 'string')"
