"""Test TSV and JSON Lines serialization and TSV parsing. The malformed lines are synthetic."""

import json
import math
import random
import struct

import numpy as np

from clickweir.functions.text import plain_decimal
from clickweir.operators.exports import from_tsv, scrub_nulls, to_json_lines, to_tsv
from tests.comparing import assert_rows
from tests.samples import utc

FIELDS = {"at": "timestamp", "label": "string", "value": "double", "count": "int"}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())


def test_plain_decimal_uses_shortest_positional_notation(spark):
    rng = random.Random(5)
    values = [
        0.0,
        -0.0,
        1.0,
        0.1 + 0.2,
        1e7,
        1e-4,
        -1234567.125,
        2e23,
        5e-324,
        1.7976931348623157e308,
    ]
    values += [
        rng.randrange(10**6) * 10.0 ** rng.randrange(-12, 12) for _ in range(500)
    ]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values += [rng.uniform(1.9e25, 3.9e25) for _ in range(500)]
    values += [10 ** rng.uniform(15, 38) for _ in range(2000)]
    values += [2.0**power for power in range(-1074, 1024)] + [
        float(f"1e{power}") for power in range(40)
    ]
    rows = [
        (value, np.format_float_positional(value, trim="0"))
        for value in values
        if math.isfinite(value)
    ]
    rows += [(value, None) for value in (None, math.nan, math.inf, -math.inf)]
    values_df = spark.createDataFrame([row[:1] for row in rows], "value double")
    assert_rows(values_df.select("value", plain_decimal("value")), rows)


def test_tsv_round_trip_preserves_values(spark):
    rows = [
        (utc("2024-03-10 02:30:00.001"), ' a "null" 值 ', -0.00001, 0),
        (utc("1969-12-31 23:59:59.999"), None, 1e21, None),
    ]
    lines_df = to_tsv(spark.createDataFrame(rows, SCHEMA), list(FIELDS))
    assert_rows(
        from_tsv(lines_df, FIELDS, ["at"]).drop("line"), [("", *row) for row in rows]
    )


def test_to_tsv_replaces_tabs_and_newlines_with_spaces(spark):
    events_df = spark.createDataFrame(
        [(utc("2024-01-01 00:00:00.999999"), "a\tb\r\nc", math.nan, None)], SCHEMA
    )
    assert_rows(
        to_tsv(events_df, list(FIELDS)), [("2024-01-01 00:00:00.999\ta b  c\t\t",)]
    )


def test_from_tsv_reports_invalid_fields_and_returns_nulls(spark):
    cases = {
        None: "field_count",
        "": "field_count",
        "2024-01-01 00:00:00.000\ta\t1\t1\t": "field_count",
        "\tnull\tnull\tnull": "at,value,count",
        "2023-02-29 00:00:00.000\ta\t1e3\t-1": "at,value,count",
        "2024-01-01 23:59:60.000\ta\t 1\t1": "at,value",
        "2024-01-01 24:00:00.000\ta\t1.\t1234567890": "at,value,count",
    }
    lines_df = spark.createDataFrame([(text,) for text in cases], "line string")
    assert_rows(
        from_tsv(lines_df, FIELDS, ["at"]),
        [(*case, None, None, None, None) for case in cases.items()],
    )


def test_json_lines_preserve_nulls_and_use_minimal_escaping(spark):
    row = (utc("2024-01-01 00:00:00.0019"), '/"\\\n\x1f值😀\x7f', 1e-5, None)
    events_df = spark.createDataFrame([row], SCHEMA)
    (line,) = to_json_lines(events_df).first()
    escaped_label = '"/\\"\\\\\\n\\u001F值😀\x7f"'
    assert (
        line
        == f'{{"at":"2024-01-01T00:00:00.001Z","label":{escaped_label},"value":0.00001,"count":null}}'
    )
    assert json.loads(line)["label"] == events_df.first().label


def test_scrub_nulls_respects_unicode_word_boundaries(spark):
    cases = [
        (None, "", 0, 0),
        ('{"a":null,"b":nullable}\tnull', '{"a":"","b":""able}\t', 2, 1),
        ("a null b-null", "a  b-", 0, 2),
        (":nullnull", ':""', 1, 1),
        *(
            (text, text, 0, 0)
            for text in ("NULL", "_null", "null1", "值null", "nullé", "𠀀null", "null٣")
        ),
        ("😀null", "😀", 0, 1),
    ]
    assert_rows(
        scrub_nulls(spark.createDataFrame([case[:1] for case in cases], "line string")),
        cases,
    )
