"""Malformed JSON must not fail a job. The malformed inputs in these tests are synthetic."""

import json
import random

from clickweir.functions.json_values import parse_json_sql
from clickweir.operators.progress import parse_reports
from clickweir.sources.extracts import ACCOUNT_RECORD_SCHEMA, parse_records
from clickweir.sources.storage import create_literal_df
from tests.samples import event, message, table, write_table

# Two distinct unpaired surrogates that collide as keys when encoded to UTF-8.
LONE_SURROGATE_KEYS = {chr(0xD800): "x", chr(0xD801): "y"}
OPEN_SCHEMA = "com.shop/open/jsonschema/1-0-0"


def test_report_and_extract_parsers_tolerate_malformed_json(spark):
    report = {
        "id": "s",
        "runId": "r",
        "batchId": 1,
        "timestamp": "2024-01-01T00:00:00Z",
        "durationMs": LONE_SURROGATE_KEYS,
    }
    reports_df = table(
        spark,
        "progress_reports",
        [{"report_id": 1, "report": json.dumps(report | LONE_SURROGATE_KEYS)}],
    )
    assert len(parse_reports(reports_df).collect()) == 1
    texts = [
        json.dumps({"record_id": 1, **LONE_SURROGATE_KEYS}),
        json.dumps({"record_id": LONE_SURROGATE_KEYS}),
        '{"record_id":1},"end of text"',
    ]
    lines_df = create_literal_df(
        spark, [("a.json", text) for text in texts], "file_path string, text string"
    )
    assert [
        row.is_sound for row in parse_records(lines_df, ACCOUNT_RECORD_SCHEMA).collect()
    ] == [True, False, False]


def test_json_validity_matches_python_for_fuzzed_escapes_and_suffixes(spark):
    rng = random.Random(8)
    fragments = [
        "\\",
        "\\\\",
        '\\"',
        "?",
        "u",
        "d800",
        *(f"\\u{code}" for code in "d800 D83D de00 DFFF 0041 d8".split()),
    ]
    suffixes = ["", "", "", " \n", "]", ',"x"', ',"x"]', "}", "\\"]

    def generate_json_object(depth):
        keys = (
            "".join(rng.choices(fragments, k=rng.randrange(1, 4))) for _ in range(2)
        )
        return (
            "{"
            + ",".join(
                f'"{key}":{generate_json_object(depth - 1) if depth else 1}'
                for key in keys
            )
            + "}"
        )

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a repeated key")

    def is_valid_json(text):
        try:
            return json.loads(text, object_pairs_hook=reject_duplicate_keys) is None
        except ValueError:
            return False

    texts = [
        generate_json_object(rng.randrange(2)) + rng.choice(suffixes)
        for _ in range(5000)
    ]
    parsed_df = create_literal_df(spark, zip(texts), "text string").selectExpr(
        "text",
        f"transform(map_values({parse_json_sql('text', 'map<string, variant>')}), v -> schema_of_variant(v))",
    )
    assert [(text, schemas is not None) for text, schemas in parsed_df.collect()] == [
        (text, is_valid_json(text)) for text in texts
    ]
