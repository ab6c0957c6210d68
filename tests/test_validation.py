"""Tests for message and event validation. The malformed payloads are synthetic."""

import json
import random
import re

import pytest

from clickweir.functions.json_schema import UnsupportedSchemaError
from clickweir.functions.text import join_sorted_distinct
from clickweir.operators.enrich import validate_messages, error_codes
from clickweir.operators.entities import explode_entities, validate_entities
from clickweir.operators.payloads import (
    explode_payloads,
    with_invalid_keys,
    with_tracker_columns,
)
from clickweir.sources.registry import load_registry
from tests.comparing import assert_rows
from tests.samples import body, entity, event, messages, table

SCREEN = "org.example.tracker/screen_view/jsonschema/1-0-0"
VALID_BODY = body(event())


def get_validation_error_codes(spark, registry, bodies):
    validated_df = validate_messages(messages(spark, bodies), registry)
    return validated_df.select("message_offset", "event_index", error_codes())


def test_malformed_body_yields_single_bad_event(spark, registry):
    bodies = [
        None,
        b"",
        b"null",
        b"[" + VALID_BODY + b"]",
        VALID_BODY[:-1],
        VALID_BODY + b"x",
        VALID_BODY + b"]",
        VALID_BODY + VALID_BODY,
        VALID_BODY + b"," + VALID_BODY,
        b"\xef\xbb\xbf" + VALID_BODY,
        VALID_BODY.replace(b"e1", b"\xff"),
        VALID_BODY.replace(b"e1", b"e\n1"),
        VALID_BODY.replace(b'"', b"'"),
        VALID_BODY.replace(b"1-0-3", b"1-0-5"),
        body(),
        body(event(), None),
        body(event(), "text"),
        body(event(), event(unlisted=None)),
        body(event(dtm=1)),
        body(event(**{"a: STRING, b": 1})),
        body(event(uid={"nested": "object"})),
        b"[" * 5000,
    ]
    expected = [(offset, -1, "malformed_payload") for offset in range(len(bodies))]
    assert_rows(get_validation_error_codes(spark, registry, bodies), expected)


def test_accepts_json_formatting_variants_and_extra_keys(spark, registry):
    reordered = dict(reversed(json.loads(VALID_BODY).items()), extra=[1, None])
    bodies = [
        b" \r\n\t" + VALID_BODY + b"\n",
        VALID_BODY.replace(b"/", b"\\/").replace(b"eid", b"\\u0065id"),
        json.dumps(reordered, indent=2).encode(),
        body(
            event(
                **{
                    "": "",
                    "odd `key`: BIGINT": "x",
                    "鍵": "y",
                    "7": "z",
                    "EID": "other",
                }
            )
        ),
        body(event(**{f"key{index}": "x" for index in range(5000)})),
    ]
    assert_rows(
        get_validation_error_codes(spark, registry, bodies),
        [(offset, 0, "") for offset in range(len(bodies))],
    )


def test_applies_all_checks_to_each_event_independently(spark, registry):
    unregistered = entity("x/y/jsonschema/1-0-0")
    invalid = entity(SCREEN, name=1)
    cases = [
        (event(custom=entity(SCREEN, name="home")), ""),
        (event(contexts=[], ue_pr=""), ""),
        (
            event(contexts=[unregistered], custom=invalid, e="SE"),
            "invalid_field,schema_not_found,schema_violation",
        ),
        (
            event(contexts=[unregistered, {"schema": "no uri", "data": {}}]),
            "invalid_field",
        ),
        (
            event(contexts=[{**unregistered, "data": []}], custom=invalid),
            "invalid_field,schema_violation",
        ),
        (event(contexts=[None]), "invalid_field"),
        (event(contexts=unregistered), "invalid_field"),
        (event(custom=[unregistered]), "invalid_field"),
        (event(co='{"data": []} trailing'), "invalid_field"),
    ]
    result_df = get_validation_error_codes(
        spark, registry, [body(*(input_event for input_event, _ in cases))]
    )
    assert_rows(
        result_df, [(0, index, codes) for index, (_, codes) in enumerate(cases)]
    )


def test_only_bad_events_retain_message_body(spark, registry):
    message_body = body(event(), event(""))
    validated_df = validate_messages(messages(spark, [message_body]), registry)
    assert_rows(
        validated_df.select("event_index", "body"), [(0, None), (1, message_body)]
    )


def test_reports_invalid_keys_without_affecting_other_columns(spark):
    events = [
        event(se_va="-1.50", res="1x99999", dtm="", cookie="0", se_la="a null\x01b"),
        event("", se_va="1e3", res="1x", dtm="9" * 14, cookie="true"),
        event(se_va="1\n", res="١x١", vid="1234567890", f_pdf="2"),
    ]
    typed_df = with_tracker_columns(
        with_invalid_keys(explode_payloads(messages(spark, [body(*events)])))
    )
    assert_rows(
        typed_df.select(
            "event",
            "se_value",
            "screen_height",
            "cookies_enabled",
            "se_label",
            "invalid_keys",
        ),
        [
            ("struct", -1.5, 99999, False, "a null\x01b", ""),
            ("struct", None, None, None, None, "cookie,dtm,eid,res,se_va"),
            ("struct", None, None, None, None, "f_pdf,res,se_va,vid"),
        ],
    )


def get_json_types(value) -> set[str]:
    scalar_types = {
        bool: {"boolean"},
        int: {"integer", "number"},
        float: {"number"},
        str: {"string"},
    }
    return {**scalar_types, list: {"array"}, dict: {"object"}, type(None): {"null"}}[
        type(value)
    ]


def breaks(value, rules) -> bool:
    """Return whether a value violates the given JSON Schema draft 4 rules (reference implementation)."""
    if isinstance(rules, bool):
        return not rules
    value_types = get_json_types(value)
    allowed_types = rules.get("type")
    if allowed_types and not value_types & (
        {allowed_types} if isinstance(allowed_types, str) else set(allowed_types)
    ):
        return True
    if "enum" in rules and not any(
        value == item and value_types & get_json_types(item) for item in rules["enum"]
    ):
        return True
    if "string" in value_types:
        has_valid_length = (
            rules.get("minLength", 0)
            <= len(value)
            <= rules.get("maxLength", len(value))
        )
        return not (
            has_valid_length
            and re.search(re.sub(r"\$\Z", r"\\Z", rules.get("pattern", "")), value)
        )
    if "number" in value_types:
        return not rules.get("minimum", value) <= value <= rules.get("maximum", value)
    if "array" in value_types:
        item_rules = rules.get("items", {})
        return any(
            map(
                breaks,
                value,
                (
                    item_rules
                    if isinstance(item_rules, list)
                    else [item_rules] * len(value)
                ),
            )
        )
    return "object" in value_types and bool(failed_fields(value, rules))


def failed_fields(data: dict, rules: dict) -> list[str]:
    additional_rules = rules.get("additionalProperties", True)
    invalid = [
        name
        for name in data
        if breaks(data[name], rules.get("properties", {}).get(name, additional_rules))
    ]
    return sorted(
        invalid + [name for name in rules.get("required", []) if name not in data]
    )


RULES = [
    {},
    {"type": "integer", "minimum": 0, "maximum": 2**63 - 2},
    {"type": "integer"},
    {"type": ["number", "null"], "minimum": -0.5, "maximum": 1},
    {"type": "string", "minLength": 1, "maxLength": 2},
    {"type": ["string", "null"], "pattern": "^[a$]{1,2}$", "enum": ["a", "a\n", None]},
    {"minLength": 2, "maximum": 0, "pattern": "\\d"},
    {"enum": ["1", 1, True, None, [1], {"x": 1}]},
    {"type": "boolean"},
    {"type": "array", "items": {"type": "array", "items": {"type": "integer"}}},
    {"items": [{"type": "integer"}, {"type": "string"}]},
    {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}},
    {"additionalProperties": {"type": "object", "required": ["x"]}},
    {"properties": {"x": {}}, "additionalProperties": False},
]
VALUES = [
    *(
        None,
        True,
        False,
        0,
        1,
        -1,
        1.0,
        0.5,
        -1e-30,
        1e30,
        2**63 - 2,
        2**63 - 1,
        10**25,
    ),
    *("", "1", "a", "a\n", "$a", "abc", "😀😀", "true"),
    *([], [1], [1, "a"], [1, 1], [[1], []], [[None]]),
    *({}, {"x": 1}, {"x": None}, {"X": 1}, {"y": {"x": 1}}),
]


def test_entity_validation_matches_reference_implementation(spark):
    rng = random.Random(3)
    field_names = ["a", "A", "it's", "back\\slash", "${var}", "dot.ted", "`", "值"]
    cases = [
        ({"properties": {"a": rules}}, [{"a": value} for value in VALUES])
        for rules in RULES
    ]
    for _ in range(8):
        schema = {
            "properties": {
                name: rng.choice(RULES) for name in rng.sample(field_names, 5)
            },
            "required": rng.sample(field_names, 2),
            "additionalProperties": rng.choice([True, False, rng.choice(RULES)]),
        }
        samples = [
            {name: rng.choice(VALUES) for name in rng.sample(field_names, 4)}
            for _ in range(30)
        ]
        cases.append((schema, samples))
    registry = {
        f"iglu:v/n/jsonschema/1-0-{index}": schema
        for index, (schema, _) in enumerate(cases)
    }
    contexts = [
        {"schema": uri, "data": data}
        for uri, (_, samples) in zip(registry, cases)
        for data in samples
    ]
    entities_df = explode_entities(
        explode_payloads(messages(spark, [body(event(contexts=contexts))]))
    )
    expected_failures = [
        ",".join(failed_fields(context["data"], registry[context["schema"]]))
        for context in contexts
    ]
    assert_rows(
        validate_entities(entities_df, registry).select(
            "entity_index", "outcome", join_sorted_distinct("failed_fields")
        ),
        [
            (index, "schema_violation" if fields else "valid", fields)
            for index, fields in enumerate(expected_failures)
        ],
    )


def build_registry(spark, *entries):
    columns = ("repository", "priority", "vendor_prefixes", "json_schema")
    rows = [
        dict(zip(columns, entry), schema_uri="iglu:com.shop/cart/jsonschema/1-0-0")
        for entry in entries
    ]
    return load_registry(table(spark, "schema_registry", rows))


def test_registry_resolves_by_vendor_prefix_then_priority_then_name(spark):
    registry = build_registry(
        spark,
        ("a", 0, ["org."], '{"title": "foreign"}'),
        ("b", 2, ["com."], '{"title": "later"}'),
        ("c", 1, ["net.", "com.sh"], '{"title": "winner"}'),
        ("d", 1, ["com."], '{"title": "greater name"}'),
    )
    assert list(registry.values()) == [{"title": "winner"}]


@pytest.mark.parametrize(
    "schema",
    [
        '{"oneOf": []}',
        '{"properties": {"a": {"items": {"format": "uuid"}}}}',
        '{"type": "text"}',
        "[]",
        "{",
    ],
)
def test_registry_rejects_unsupported_schema_even_if_shadowed(spark, schema):
    with pytest.raises(UnsupportedSchemaError, match="in shadowed"):
        build_registry(spark, ("first", 0, [], "{}"), ("shadowed", 1, [], schema))
