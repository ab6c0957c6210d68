"""Compare incoming entities with the registry: schema usage, undeclared fields and upgrade impact."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from clickweir.functions.json_values import as_object_sql, json_type_sql
from clickweir.operators.entities import (
    SCHEMA_URI_PATTERN,
    VALID,
    validation_result_sql,
    with_uri_parts,
)
from clickweir.operators.projection import with_computed_once
from clickweir.sources.registry import Registry, resolve_schemas
from clickweir.sources.storage import create_literal_df


def _usage_aggregates() -> list[Column]:
    return [
        count("*").alias("entities"),
        F.min("enqueued_time").alias("first_seen"),
        F.max("enqueued_time").alias("last_seen"),
    ]


def summarize_schema_usage(
    entities: DataFrame, registry_entries: DataFrame
) -> DataFrame:
    """Summarize usage of each referenced schema URI, along with the repository that serves it."""
    usage = entities.groupBy("schema_uri").agg(*_usage_aggregates())
    return usage.join(resolve_schemas(registry_entries), "schema_uri", "left")


def find_undeclared_fields(entities: DataFrame, registry: Registry) -> DataFrame:
    """Find top-level entity fields that their schema does not declare, grouped by JSON type."""
    declared_fields = create_literal_df(
        entities.sparkSession,
        [(uri, list(schema.get("properties", {}))) for uri, schema in registry.items()],
        "schema_uri string, declared array<string>",
    )
    is_undeclared = "array_contains(declared, name) IS NOT TRUE"
    undeclared_fields = (
        f"map_filter({as_object_sql('data')}, (name, value) -> {is_undeclared})"
    )
    return (
        entities.join(declared_fields, "schema_uri", "left")
        .selectExpr("*", f"explode({undeclared_fields}) AS (field_name, value)")
        .groupBy(
            "schema_uri",
            "field_name",
            expr(json_type_sql("value")).alias("json_type"),
            isnotnull("declared").alias("schema_known"),
        )
        .agg(*_usage_aggregates())
    )


def assess_upgrade_impact(entities: DataFrame, registry: Registry) -> DataFrame:
    """Compare validation results under each schema URI and under the latest version of its model."""
    latest_schemas = create_literal_df(
        entities.sparkSession,
        [(*model_key, uri) for model_key, uri in _latest_versions(registry).items()],
        "vendor string, entity_name string, schema_format string, model int, latest_uri string",
    )
    joined = with_uri_parts(entities).join(latest_schemas, latest_schemas.columns[:-1])

    def is_valid_sql(uri: str) -> str:
        return f"({validation_result_sql(uri, 'data', registry)}).outcome = '{VALID}'"

    validated = with_computed_once(joined, own=expr(is_valid_sql("schema_uri")))
    is_latest = "latest_uri = schema_uri"
    validated = with_computed_once(
        validated, new=expr(f"if({is_latest}, own, {is_valid_sql('latest_uri')})")
    )
    return validated.groupBy("schema_uri", "latest_uri").agg(
        expr("count_if(own AND new) AS pass_both"),
        expr("count_if(own AND NOT new) AS newly_failing"),
        expr("count_if(NOT own AND new) AS newly_passing"),
        expr("count_if(NOT own AND NOT new) AS fail_both"),
    )


def _latest_versions(registry: Registry) -> dict[tuple[str, str, str, int], str]:
    """Map each (vendor, name, format, model) to the URI with the highest revision and addition."""
    versions = [
        match for uri in registry if (match := re.fullmatch(SCHEMA_URI_PATTERN, uri))
    ]
    latest = {}
    for match in sorted(versions, key=lambda m: (-int(m[5]), -int(m[6]), m[0])):
        vendor, name, schema_format, model, _, _ = match.groups()
        latest.setdefault((vendor, name, schema_format, int(model)), match[0])
    return latest
