"""Queries for event schema usage, validation and drift."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.text import join_sorted_distinct
from clickweir.operators.entities import explode_entities, validate_entities
from clickweir.operators.payloads import explode_payloads
from clickweir.operators.schema_usage import (
    summarize_schema_usage,
    find_undeclared_fields,
    assess_upgrade_impact,
)
from clickweir.queries.inputs import (
    read_messages_for_parsing,
    registry,
    load_registry_for_messages,
)
from clickweir.sources.tables import EVENT_POSITION_KEY, read_table


def _read_entities(spark: SparkSession, folder: str) -> DataFrame:
    return explode_entities(explode_payloads(read_messages_for_parsing(spark, folder)))


def schema_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each schema in use with its source repository and usage statistics."""
    return summarize_schema_usage(
        _read_entities(spark, folder), read_table(spark, folder, "schema_registry")
    )


def schema_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each entity against its registered schema and return the outcome and failed fields."""
    schemas = load_registry_for_messages(
        read_messages_for_parsing(spark, folder), folder
    )
    return validate_entities(_read_entities(spark, folder), schemas).select(
        *EVENT_POSITION_KEY,
        "source_key",
        "entity_index",
        "schema_uri",
        "outcome",
        join_sorted_distinct("failed_fields").alias("failed_fields"),
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields that apps send but no schema declares, so that schemas and layouts can be extended."""
    return find_undeclared_fields(
        _read_entities(spark, folder), registry(spark, folder)
    )


def schema_upgrade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current entities that the latest version of their schema would newly reject or accept."""
    return assess_upgrade_impact(
        _read_entities(spark, folder),
        load_registry_for_messages(read_messages_for_parsing(spark, folder), folder),
    )
