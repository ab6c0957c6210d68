"""Derive Spark types from JSON Schemas and cast variants to them."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from clickweir.functions.json_schema import get_declared_types
from clickweir.functions.json_values import as_array_sql, as_object_sql
from clickweir.functions.sql_text import identifier, let_sql, literal, struct_sql

_PROPERTY = "property"
_SCALAR_TYPES = {
    frozenset({"boolean"}): BooleanType(),
    frozenset({"integer"}): LongType(),
    frozenset({"number"}): DoubleType(),
    frozenset({"integer", "number"}): DoubleType(),
}


def type_sql(data_type: DataType) -> str:
    """Render a type as DDL, with field names quoted."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{identifier(f.name)}: {type_sql(f.dataType)}" for f in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def merge_fields(versions: Sequence[dict]) -> StructType:
    """Merge the properties of all versions of an object schema into a struct, in order of appearance.

    Field names are case-insensitive in Spark and most SQL engines. A property whose name differs from an earlier
    one only in case gets the suffix ``_2`` (or the next unused number), with its original name kept in metadata.
    """
    schemas_by_property = {}
    for version in versions:
        for name, subschemas in version.get("properties", {}).items():
            schemas_by_property.setdefault(name, []).append(subschemas)
    fields = {}
    for name, subschemas in schemas_by_property.items():
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in fields
        )
        metadata = {} if unique_name == name else {_PROPERTY: name}
        fields[unique_name.lower()] = StructField(
            unique_name, merge_types(subschemas), metadata=metadata
        )
    return StructType(list(fields.values()))


def widen_type(base: DataType, other: DataType) -> DataType:
    """Recursively extend ``base`` with the fields found only in ``other``. On a conflict, keep the base type."""
    if isinstance(base, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(widen_type(base.elementType, other.elementType))
    if not (isinstance(base, StructType) and isinstance(other, StructType)):
        return base
    other_fields = {field.name.lower(): field for field in other}
    base_fields = [
        StructField(
            f.name,
            widen_type(f.dataType, other_fields.pop(f.name.lower(), f).dataType),
            True,
            f.metadata,
        )
        for f in base
    ]
    return StructType([*base_fields, *other_fields.values()])


def merge_types(versions: Sequence[dict]) -> DataType:
    """Return a type compatible with every schema version. Unconstrained or mixed types fall back to string."""
    json_types = frozenset(
        json_type for version in versions for json_type in _infer_json_types(version)
    ) - {"null"}
    if json_types == {"object"} and (fields := merge_fields(versions)):
        return fields
    if json_types == {"array"}:
        items = [version.get("items") for version in versions]
        return ArrayType(
            merge_types([item if isinstance(item, dict) else {} for item in items])
        )
    return _SCALAR_TYPES.get(json_types, StringType())


def _infer_json_types(schema: dict) -> list[str]:
    return get_declared_types(schema) or ["object" if "properties" in schema else "any"]


def cast_variant_sql(value: str, schema: dict | None, data_type: DataType) -> str:
    """Cast a variant to a merged type. Fields not declared in its own schema are null."""
    if schema is None:
        return f"cast(NULL AS {type_sql(data_type)})"
    if merge_types([schema]) != data_type or _has_renamed_field(data_type):
        if isinstance(data_type, StructType):
            return _cast_struct_sql(value, schema.get("properties", {}), data_type)
        if isinstance(data_type, ArrayType) and isinstance(schema.get("items"), dict):
            item_sql = cast_variant_sql("item", schema["items"], data_type.elementType)
            return f"transform({as_array_sql(value)}, item -> {item_sql})"
    return f"try_cast({value} AS {type_sql(data_type)})"


def _has_renamed_field(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(
            _PROPERTY in field.metadata or _has_renamed_field(field.dataType)
            for field in data_type
        )
    return isinstance(data_type, ArrayType) and _has_renamed_field(
        data_type.elementType
    )


def _cast_struct_sql(value: str, properties: dict, data_type: StructType) -> str:
    fields = {}
    for field in data_type:
        name = field.metadata.get(_PROPERTY, field.name)
        fields[field.name] = cast_variant_sql(
            f"members[{literal(name)}]", properties.get(name), field.dataType
        )
    return let_sql(
        "members",
        as_object_sql(value),
        f"if(members IS NULL, NULL, {struct_sql(fields)})",
    )
