"""Compile JSON Schema (draft 4) constraints to Spark predicates, so validation runs entirely in the JVM."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator

from clickweir.functions.json_values import (
    JSON_TYPES,
    as_array_sql,
    as_integer_sql,
    as_number_sql,
    as_object_sql,
    as_string_sql,
    has_type_sql,
)
from clickweir.functions.sql_text import let_sql, literal, literals

CONSTRAINT_KEYWORDS = {
    "type",
    "required",
    "properties",
    "additionalProperties",
    "enum",
    "pattern",
    "items",
    "minLength",
    "maxLength",
    "minimum",
    "maximum",
}
# Keywords that describe a schema without restricting any value.
ANNOTATION_KEYWORDS = {"$schema", "id", "self", "title", "description", "default"}

# Matches an escape sequence, a character class or an end anchor in a regular expression.
_REGEX_TOKEN = re.compile(r"\\.|\[(?:\\.|[^\]\\])*\]|\$", re.DOTALL)


class UnsupportedSchemaError(ValueError):
    """Raised when a schema uses a feature that the validator cannot enforce."""


def get_declared_types(schema: dict) -> list[str]:
    """Return the JSON types in the schema's ``type`` keyword, or an empty list if it is absent."""
    declared = schema.get("type", [])
    return declared if isinstance(declared, list) else [declared]


def check_schema_supported(schema: object) -> None:
    """Raise ``UnsupportedSchemaError`` unless the schema and all its subschemas are supported."""
    if not isinstance(schema, dict):
        raise UnsupportedSchemaError(f"a schema must be an object, not {schema!r}")
    unsupported = sorted(set(schema) - CONSTRAINT_KEYWORDS - ANNOTATION_KEYWORDS)
    unsupported += [
        f"type {name}" for name in get_declared_types(schema) if name not in JSON_TYPES
    ]
    if unsupported:
        raise UnsupportedSchemaError(f"unsupported: {', '.join(unsupported)}")
    items = schema.get("items", [])
    subschemas = [
        *schema.get("properties", {}).values(),
        *(items if isinstance(items, list) else [items]),
    ]
    if not isinstance(schema.get("additionalProperties", True), bool):
        subschemas.append(schema["additionalProperties"])
    for subschema in subschemas:
        check_schema_supported(subschema)


def failed_fields_sql(fields: str, schema: dict) -> str:
    """Build a SQL expression listing the names of an object's missing, disallowed or invalid fields.

    ``fields`` is a map of variants. Fields with the same predicate share one CASE branch.
    """
    names_by_predicate = defaultdict(list)
    for name, subschema in schema.get("properties", {}).items():
        names_by_predicate[violates_sql("field", subschema)].append(name)
    additional_props = schema.get("additionalProperties", True)
    is_invalid = (
        str(not additional_props)
        if isinstance(additional_props, bool)
        else violates_sql("field", additional_props)
    )
    if names_by_predicate:
        cases = " ".join(
            f"WHEN name IN ({literals(names)}) THEN {predicate}"
            for predicate, names in names_by_predicate.items()
        )
        is_invalid = f"CASE {cases} ELSE {is_invalid} END"
    failed_fields = f"map_keys(map_filter(members, (name, field) -> {is_invalid}))"
    if required := literals(schema.get("required", [])):
        failed_fields = f"concat(array_except(array({required}), map_keys(members)), {failed_fields})"
    return let_sql("members", fields, failed_fields)


def violates_sql(value: str, schema: dict) -> str:
    """Build a SQL predicate that is true if a variant violates the schema. It never evaluates to null."""
    violations = [
        *_type_and_enum_violations(value, schema),
        *_string_violations(value, schema),
        *_number_violations(value, schema),
        *_nested_violations(value, schema),
    ]
    # A keyword that does not apply to the value's type evaluates to null, which is not a violation.
    return f"coalesce({' OR '.join(violations)}, false)" if violations else "false"


def _type_and_enum_violations(value: str, schema: dict) -> Iterator[str]:
    if types := get_declared_types(schema):
        yield f"NOT ({' OR '.join(has_type_sql(value, name) for name in types)})"
    if "enum" in schema:
        equality_checks = [
            _equals_sql(value, m) for m in schema["enum"] if not isinstance(m, str)
        ]
        if string_literals := literals(m for m in schema["enum"] if isinstance(m, str)):
            equality_checks.append(
                f"coalesce({_text_sql(value, schema)} IN ({string_literals}), false)"
            )
        yield f"NOT ({' OR '.join(equality_checks) or 'false'})"


def _equals_sql(value: str, enum_member: object) -> str:
    if isinstance(enum_member, (int, float)) and not isinstance(enum_member, bool):
        return f"coalesce({_compare_sql(value, '=', enum_member)}, false)"
    return f"to_json({value}) = to_json(parse_json({literal(json.dumps(enum_member))}))"


def _text_sql(value: str, schema: dict) -> str:
    """Build SQL to read a variant as a string, skipping the type check if the schema already enforces it."""
    if set(get_declared_types(schema)) - {"null"} == {"string"}:
        return f"try_cast({value} AS string)"
    return as_string_sql(value)


def _string_violations(value: str, schema: dict) -> Iterator[str]:
    text = _text_sql(value, schema)
    if "minLength" in schema:
        yield f"length({text}) < {int(schema['minLength'])}"
    if "maxLength" in schema:
        yield f"length({text}) > {int(schema['maxLength'])}"
    if "pattern" in schema:
        # In JSON Schema, `$` matches only at the end of input; in Java it also matches before a trailing newline.
        pattern = _REGEX_TOKEN.sub(
            lambda m: r"\z" if m[0] == "$" else m[0], schema["pattern"]
        )
        yield f"NOT {text} RLIKE {literal(pattern)}"


def _number_violations(value: str, schema: dict) -> Iterator[str]:
    for keyword, operator in (("minimum", "<"), ("maximum", ">")):
        if keyword in schema:
            yield _compare_sql(value, operator, schema[keyword])


def _compare_sql(value: str, operator: str, bound: float) -> str:
    double_comparison = f"{as_number_sql(value)} {operator} double('{float(bound)}')"
    if abs(bound) < 2**53 or abs(bound) > 2**63:
        return double_comparison
    # Doubles lose integer precision at this magnitude, so compare as integers where possible.
    return f"coalesce({as_integer_sql(value)} {operator} {int(bound)}, {double_comparison})"


def _nested_violations(value: str, schema: dict) -> Iterator[str]:
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        yield f"array_size({failed_fields_sql(as_object_sql(value), schema)}) > 0"
    items = schema.get("items", [])
    if isinstance(items, dict):
        yield f"exists({as_array_sql(value)}, item -> {violates_sql('item', items)})"
    else:
        for position, subschema in enumerate(items, start=1):
            item_slice = f"slice({as_array_sql(value)}, {position}, 1)"
            yield f"exists({item_slice}, item -> {violates_sql('item', subschema)})"
