"""Event flattening: one typed column per tracker key, context type and custom event type."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from clickweir.functions.schema_types import merge_fields, type_sql, cast_variant_sql
from clickweir.functions.sql_text import identifier, literal, literals
from clickweir.functions.tracker import TRACKER_COLUMNS
from clickweir.operators.enrich import (
    Enrichment,
    validate_messages,
    is_good,
    select_schemas_for_messages,
)
from clickweir.operators.entities import entity_type
from clickweir.operators.projection import to_select_exprs
from clickweir.sources.registry import Registry
from clickweir.sources.storage import create_empty_df

# The leading columns of every flat event, in order.
CANONICAL_COLUMNS = ("collector_tstamp", "etl_tstamp", *TRACKER_COLUMNS)

# Temporary column for passing PII from one enrichment to the next. It is never stored.
PII_COLUMN = "pii"

# Parquet cannot store an empty struct, so types that declare no fields use this placeholder.
_PLACEHOLDER_STRUCT = StructType().add("_no_fields", "string")


def group_schemas_by_entity_type(registry: Registry) -> dict[str, Registry]:
    """Group registered schema versions by vendor, name and model, keyed by column-name suffix."""
    schemas_by_type = defaultdict(dict)
    for uri, schema in registry.items():
        if name := entity_type(uri):
            schemas_by_type[name][uri] = schema
    return dict(sorted(schemas_by_type.items()))


def entity_fields(registry: Registry) -> list[StructField]:
    """Return the names and types of the ``entity_columns_sql`` columns without building a query plan."""
    types = [
        (name, _struct_type(versions))
        for name, versions in group_schemas_by_entity_type(registry).items()
    ]
    contexts = [
        StructField(f"contexts_{name}", ArrayType(struct)) for name, struct in types
    ]
    return contexts + [
        StructField(f"unstruct_event_{name}", struct) for name, struct in types
    ]


def entity_columns_sql(registry: Registry) -> dict[str, str]:
    """Build SQL for an array per context type and a struct per custom event type, keyed by column name."""
    types = group_schemas_by_entity_type(registry).items()
    contexts = {
        f"contexts_{name}": _structs_sql("contexts", versions)
        for name, versions in types
    }
    custom_events = {
        f"unstruct_event_{name}": _structs_sql("custom_events", versions) + "[0]"
        for name, versions in types
    }
    return contexts | custom_events


def _struct_type(versions: Registry) -> StructType:
    return merge_fields(list(versions.values())) or _PLACEHOLDER_STRUCT


def _structs_sql(entities: str, versions: Registry) -> str:
    """Build SQL that casts entities matching ``versions`` to structs, preserving order; null if none match."""
    struct_type = _struct_type(versions)
    cases = " ".join(
        f"WHEN {literal(uri)} THEN {cast_variant_sql('e.data', schema, struct_type)}"
        for uri, schema in versions.items()
    )
    matches_version = f"e -> e.schema IN ({literals(versions)})"
    structs = f"transform(filter({entities}, {matches_version}), e -> CASE e.schema {cases} END)"
    return f"if(exists({entities}, {matches_version}), {structs}, NULL)"


def flatten_events(
    validated: DataFrame,
    registry: Registry,
    keep: Sequence[str] = (),
    enrichments: Sequence[Enrichment] = (),
) -> DataFrame:
    """Enrich and flatten validated events.

    The output has the ``keep`` columns, the canonical columns, any columns added by enrichments, and the
    entity columns.
    """
    enriched = validated
    for enrichment in enrichments:
        enriched = enrichment(enriched)
    base_columns = {*validated.columns, *CANONICAL_COLUMNS}
    added_columns = [name for name in enriched.columns if name not in base_columns]
    output_columns = [
        name
        for name in (*keep, *CANONICAL_COLUMNS, *added_columns)
        if name != PII_COLUMN
    ]
    return enriched.selectExpr(
        *map(identifier, output_columns), *to_select_exprs(entity_columns_sql(registry))
    )


def good_flat_events(
    messages: DataFrame,
    registry: Registry,
    keep: Sequence[str] = (),
    enrichments: Sequence[Enrichment] = (),
) -> DataFrame:
    """Validate log messages and flatten the good events, with a column for every type in the registry."""
    schemas = select_schemas_for_messages(messages, registry)
    flat = flatten_events(
        validate_messages(messages, schemas).filter(is_good()),
        schemas,
        keep,
        enrichments,
    )
    missing = entity_fields(
        {uri: schema for uri, schema in registry.items() if uri not in schemas}
    )
    return flat.selectExpr(
        "*",
        *to_select_exprs(
            {f.name: f"cast(NULL AS {type_sql(f.dataType)})" for f in missing}
        ),
    )


def flat_event_schema(spark: SparkSession, registry: Registry) -> StructType:
    """Return the flat event schema, which defines the columns available to a layout."""
    validated = validate_messages(
        create_empty_df(spark, "enqueued_time timestamp, body binary"), registry={}
    )
    return StructType([*flatten_events(validated, {}).schema, *entity_fields(registry)])
