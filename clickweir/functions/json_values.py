"""Strict JSON accessors built on the variant type, with no type coercion and no runtime errors."""

import secrets

from clickweir.functions.sql_text import let_sql, literal, matches_sql

JSON_TYPES = ("string", "integer", "number", "boolean", "null", "array", "object")

# Generated randomly at application startup, so it cannot appear in the input.
_END_SENTINEL = secrets.token_hex(16)
# Integers wider than 64 bits are stored as decimals with a precision of 19 or more.
_WIDE_INTEGER = r"DECIMAL\((19|[23]\d),0\)"
_HIGH_HALF = r"[89abAB]\p{XDigit}{2}"
_LOW_HALF = r"[c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = rf"\\u[dD]({_HIGH_HALF}(?!\\u[dD]{_LOW_HALF})|(?<!\\u[dD]{_HIGH_HALF}\\u[dD]){_LOW_HALF})"


def parse_json_sql(text: str, data_type: str) -> str:
    """Parse JSON text as ``data_type``, returning null unless it is exactly one JSON value.

    The variant parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must be the sentinel.
    """
    return let_sql(
        "parsed",
        f"""try_parse_json(concat('[', {_replace_lone_surrogates_sql(text)}, ',"{_END_SENTINEL}"]'))""",
        f"""if(try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}',
               try_variant_get(parsed, '$[0]', {literal(data_type)}), NULL)""",
    )


def _replace_lone_surrogates_sql(text: str) -> str:
    """Map each lone surrogate escape to a distinct private-use character.

    UTF-8 cannot encode lone surrogates, so a variant would store them all as ``?``. Two different keys could
    then collide, and every later access to the variant would throw.
    """
    normalized = f"replace({text}, {literal(r'\\')}, {literal(r'\u005c')})"
    remapped = f"regexp_replace({normalized}, {literal(_LONE_SURROGATE)}, {literal(r'\\ue$1')})"
    return f"if(contains({text}, {literal(r'\u')}), {remapped}, {text})"


def may_contain_word_sql(text: str, word: str) -> str:
    """Prefilter JSON text without parsing it: false only if none of its strings can contain ``word``.

    The word must consist of letters, digits and ``._-``, which JSON encodes only literally or as Unicode escapes.
    """
    return f"(contains({text}, {literal(word)}) OR contains({text}, {literal(r'\u')}))"


def has_type_sql(value: str, json_type: str) -> str:
    """Check whether a variant has the JSON type. An integer is also a number, but ``1.0`` is not an integer."""
    variant_schema = f"schema_of_variant({value})"
    return {
        "string": f"{variant_schema} = 'STRING'",
        "integer": f"({variant_schema} = 'BIGINT' OR {matches_sql(variant_schema, _WIDE_INTEGER)})",
        "number": f"substring_index({variant_schema}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
        "boolean": f"{variant_schema} = 'BOOLEAN'",
        "null": f"is_variant_null({value})",
        "array": f"startswith({variant_schema}, 'ARRAY')",
        "object": f"isnotnull(try_cast({value} AS struct<>))",
    }[json_type]


def json_type_sql(value: str) -> str:
    """Return the name of a variant's JSON type, distinguishing integers from other numbers."""
    cases = " ".join(
        f"WHEN {has_type_sql(value, name)} THEN '{name}'" for name in JSON_TYPES
    )
    return f"CASE {cases} END"


def as_string_sql(value: str) -> str:
    """Cast a JSON string to string; null for any other value."""
    return f"if({has_type_sql(value, 'string')}, try_cast({value} AS string), NULL)"


def as_integer_sql(value: str) -> str:
    """Cast a JSON integer to bigint; null for any other value."""
    return (
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def as_number_sql(value: str) -> str:
    """Cast a JSON number to double; null for any other value."""
    return f"if({has_type_sql(value, 'number')}, try_cast({value} AS double), NULL)"


def as_object_sql(value: str) -> str:
    """Cast a JSON object to a map of variants; null for any other value."""
    return f"try_cast({value} AS map<string, variant>)"


def as_array_sql(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_cast({value} AS array<variant>)"
