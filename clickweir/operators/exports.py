"""Serialization of events to TSV and JSON Lines, and parsing from TSV."""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    to_json,
    translate,
)
from pyspark.sql.types import AtomicType, DoubleType, StructField, TimestampType

from clickweir.functions.sql_text import identifier, literal, matches_sql, struct_sql
from clickweir.functions.text import plain_decimal
from clickweir.functions.times import MILLISECOND_PATTERN, format_utc, parse_time_sql
from clickweir.functions.tracker import COUNT_PATTERN, DECIMAL_PATTERN
from clickweir.operators.projection import with_computed_once

# The fields of the legacy TSV export in column order, followed by the required (non-empty) fields.
LEGACY_FIELDS = {
    "collector_tstamp": "timestamp",
    "etl_tstamp": "timestamp",
    "event": "string",
    "event_id": "string",
    "app_id": "string",
    "platform": "string",
    "user_id": "string",
    "domain_userid": "string",
    "device_created_tstamp": "timestamp",
    "se_category": "string",
    "se_action": "string",
    "se_label": "string",
    "se_value": "double",
    "session_index": "int",
    "contexts": "string",
    "unstruct_event": "string",
}
REQUIRED_FIELDS = ("collector_tstamp", "event", "event_id")

_NUMBER_PATTERNS = {"double": DECIMAL_PATTERN, "int": COUNT_PATTERN}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}
# Java lookbehind matches whole code points only if the pattern contains a supplementary (non-BMP) character.
_WORD_CHARACTER = "[\\p{L}\\p{Nd}_\N{MATHEMATICAL BOLD CAPITAL A}]"
# Start with the literal so the regex engine can skip ahead to it.
_NULL_WORD_PATTERN = f"null(?<!{_WORD_CHARACTER}null)(?!{_WORD_CHARACTER})"


def to_tsv(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize each event as a TSV ``line``. Nulls become empty; tabs and line breaks in values become spaces."""
    cells = [
        coalesce(_format_tsv_field(events.schema[name]), lit("")) for name in fields
    ]
    return events.select(concat_ws("\t", *cells).alias("line"))


def _format_tsv_field(field: StructField) -> Column:
    value = col(identifier(field.name))
    if isinstance(field.dataType, TimestampType):
        return format_utc(value)
    if isinstance(field.dataType, DoubleType):
        return plain_decimal(field.name)
    is_scalar = isinstance(field.dataType, AtomicType)
    text = value.cast("string") if is_scalar else to_json(value, _JSON_OPTIONS)
    return translate(text, "\t\r\n", "   ")


def from_tsv(
    lines: DataFrame,
    fields: Mapping[str, str] = LEGACY_FIELDS,
    required: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Parse each TSV ``line`` into typed columns and add ``errors``, which lists the invalid fields.

    A line with the wrong number of fields gets the error ``field_count``. If a line has any
    error, all of its parsed fields are null.
    """
    cast_exprs, error_exprs = {}, []
    for index, (name, data_type) in enumerate(fields.items()):
        cell = f"nullif(get(cells, {index}), '')"
        cast_exprs[name] = _cast_sql(cell, data_type)
        is_expected = "true" if name in required else f"{cell} IS NOT NULL"
        is_missing = f"typed.{identifier(name)} IS NULL"
        error_exprs.append(f"if({is_expected} AND {is_missing}, {literal(name)}, NULL)")
    field_count_matches = f"array_size(cells) = {len(fields)}"
    errors = f"if({field_count_matches}, concat_ws(',', {', '.join(error_exprs)}), 'field_count')"
    parsed = with_computed_once(lines, cells=split("line", "\t"))
    parsed = with_computed_once(parsed, typed=expr(struct_sql(cast_exprs)))
    return parsed.selectExpr("*", f"{errors} AS errors").selectExpr(
        *lines.columns,
        "errors",
        *(
            f"if(errors = '', typed.{name}, NULL) AS {name}"
            for name in map(identifier, fields)
        ),
    )


def _cast_sql(cell: str, data_type: str) -> str:
    if data_type == "timestamp":
        return parse_time_sql(cell, MILLISECOND_PATTERN)
    value = f"try_cast({cell} AS {data_type})"
    if data_type in _NUMBER_PATTERNS:
        return f"if({matches_sql(cell, _NUMBER_PATTERNS[data_type])}, {value}, NULL)"
    return value


def to_json_lines(events: DataFrame) -> DataFrame:
    """Serialize each event as a compact JSON ``line`` with all columns, UTC timestamps and plain decimals."""
    members = []
    for is_double, fields in groupby(
        events.schema, lambda f: isinstance(f.dataType, DoubleType)
    ):
        names = [field.name for field in fields]
        if is_double:
            members += [_json_number_member(name) for name in names]
        else:
            members.append(_json_members(F.struct(*map(identifier, names))))
    return events.select(
        concat(lit("{"), concat_ws(",", *members), lit("}")).alias("line")
    )


def _json_members(struct: Column) -> Column:
    """Serialize a struct as JSON without the outer braces."""
    return regexp_extract(to_json(struct, _JSON_OPTIONS), r"(?s)\A\{(.*)\}\z", 1)


def _json_number_member(name: str) -> Column:
    """Format a double as a JSON member. ``to_json`` would use scientific notation and quote non-finite values."""
    return concat(
        lit(json.dumps(name) + ":"), coalesce(plain_decimal(name), lit("null"))
    )


def scrub_nulls(lines: DataFrame) -> DataFrame:
    """Add ``scrubbed``, each ``line`` with nulls removed as consumers of the legacy export expect.

    ``:null`` is replaced with ``:""``, then the word ``null`` is deleted, even inside text values.
    ``replaced`` and ``deleted`` count the replacements and deletions.
    """
    line = coalesce("line", lit(""))
    quoted = replace(line, lit(":null"), lit(':""'))
    return lines.withColumns(
        {
            "scrubbed": regexp_replace(quoted, _NULL_WORD_PATTERN, ""),
            "replaced": regexp_count(line, lit(":null")),
            "deleted": regexp_count(quoted, lit(_NULL_WORD_PATTERN)),
        }
    )
