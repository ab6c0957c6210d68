"""Test collector line and web hit processing against a pure Python reference. The corrupt lines are synthetic."""

import base64
import hashlib
import re
import struct
from collections import Counter, defaultdict
from datetime import timedelta
from urllib.parse import parse_qsl, urlsplit

import pytest

from clickweir.functions.thrift import RECORD_TYPE
from clickweir.operators.collector import decode_lines, encode_records
from clickweir.queries import collector
from tests.comparing import assert_rows
from tests.samples import body, event, message, read_rows, table, utc, write_table

REFERRER, QUERY, BODY, HEADERS, HOSTNAME = 310, 330, 340, 350, 400
TIMESTAMP_FIELD = struct.pack(">bhq", 10, 200, 1706000000123)


def field(field_id: int, value: str | bytes) -> bytes:
    data = value.encode() if isinstance(value, str) else value
    return struct.pack(">bhi", 11, field_id, len(data)) + data


def line(*parts: bytes) -> str:
    return base64.b64encode(b"".join(parts)).decode()


CORRUPT_LINES = [
    None,
    "",
    "not base64!",
    "é",
    line(TIMESTAMP_FIELD, b"\0") + "\n",
    line(TIMESTAMP_FIELD),
    line(TIMESTAMP_FIELD, b"\0\0"),
    line(field(QUERY, "e=pv"), b"\0"),
    line(struct.pack(">bhq", 10, 200, -1), b"\0"),
    line(struct.pack(">bhq", 10, 200, 10**13), b"\0"),
    line(TIMESTAMP_FIELD, struct.pack(">bhi", 11, QUERY, 2**31 - 1), b"x\0"),
    line(TIMESTAMP_FIELD, struct.pack(">bhi", 11, QUERY, -1), b"\0"),
    line(TIMESTAMP_FIELD, struct.pack(">bhbi", 15, HEADERS, 11, 2**31 - 1), b"\0"),
    line(TIMESTAMP_FIELD, struct.pack(">bhi", 8, 999, 1), b"\0"),
    line(TIMESTAMP_FIELD, field(QUERY, b"\xff"), b"\0"),
]
EDGE_CASE_QUERIES = [
    "&&e=se&e=pv&eid=a+b%2B%2520&=empty&flag&x=1=2&sid=s",
    "e=pv&eid=%ef%bf%bd�&%65id=%E5%80%BC&E=other",
    "e=pv&eid=%",
    "e=pv&eid=%-1",
    "e=pv&eid=%E5%80",
    "e=pv&eid=%ED%A0%80",
    "e=pv&eid=%E2%EF%BF%BD",
    "&",
]
EDGE_CASE_REFERRERS = [
    "http://a:b@c@Mail.Seek.Example:80?x",
    "https://",
    "http://[::1]:8/",
    "http://SHOP.test#",
]
EDGE_CASE_LINES = [
    *(line(field(QUERY, query), TIMESTAMP_FIELD, b"\0") for query in EDGE_CASE_QUERIES),
    *(
        line(
            TIMESTAMP_FIELD,
            field(QUERY, "e=pv"),
            field(HOSTNAME, "Shop.Test"),
            field(REFERRER, url),
            b"\0",
        )
        for url in EDGE_CASE_REFERRERS
    ),
    line(
        field(BODY, "first"),
        field(999, b"\xff"),
        field(BODY, body(event(), event(""))),
        TIMESTAMP_FIELD,
        b"\0",
    ),
    line(
        TIMESTAMP_FIELD,
        field(QUERY, ""),
        struct.pack(">bhbi", 15, HEADERS, 11, 0),
        b"\0",
    ),
]


def decode(text: str | None) -> dict | None:
    """Decode a base64 Thrift line into a dict keyed by field ID. Return None if it is invalid."""

    def unpack_next(fmt: str):
        nonlocal data
        values, data = struct.unpack_from(fmt, data), data[struct.calcsize(fmt) :]
        return values[0]

    fields = {}
    try:
        data = base64.b64decode(text, validate=True)
        while field_type := unpack_next(">b"):
            field_id = unpack_next(">h")
            if field_type == 10:
                fields[field_id] = unpack_next(">q")
            elif field_type == 11:
                value = unpack_next(f"{unpack_next('>i')}s")
                fields[field_id] = value if field_id in (BODY, 999) else value.decode()
            elif field_type == 15 and unpack_next(">b") == 11:
                fields[field_id] = [
                    unpack_next(f"{unpack_next('>i')}s").decode()
                    for _ in range(unpack_next(">i"))
                ]
            else:
                return None
    except (TypeError, ValueError, struct.error):
        return None
    return fields if not data and 0 <= fields.get(200, -1) < 10**13 else None


def parameters(record: dict) -> list[tuple[str, str]] | None:
    if re.search("%(?![0-9a-fA-F]{2})", record[QUERY]):
        return None
    try:
        return parse_qsl(record[QUERY], keep_blank_values=True, errors="strict")
    except UnicodeDecodeError:
        return None


def get_record_timestamp(record: dict):
    return utc("1970-01-01") + timedelta(milliseconds=record[200])


def referrer_host(record: dict) -> str | None:
    url = urlsplit(record.get(REFERRER, ""))
    host = url.hostname if url.scheme in ("http", "https") else None
    return f"[{host}]" if host and ":" in host else host


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    """Return a table directory with the sample collector lines plus corrupt and edge-case lines."""
    path = tmp_path_factory.mktemp("lines")
    edge_case_rows = [
        {"line_id": -n, "line": text}
        for n, text in enumerate(CORRUPT_LINES + EDGE_CASE_LINES, start=1)
    ]
    write_table(
        path, "collector_lines", read_rows(tables, "collector_lines") + edge_case_rows
    )
    write_table(path, "schema_registry", read_rows(tables, "schema_registry"))
    return str(path)


@pytest.fixture(scope="module")
def records(folder):
    return {
        row["line_id"]: decode(row["line"])
        for row in read_rows(folder, "collector_lines")
    }


@pytest.fixture(scope="module")
def hits(records):
    return {
        line_id: record
        for line_id, record in records.items()
        if record and record.get(QUERY)
    }


def test_decoding_matches_reference(spark, folder, records):
    assert not any(map(decode, CORRUPT_LINES)) and all(map(decode, EDGE_CASE_LINES))
    expected = []
    for line_id, record in records.items():
        values = [None] * 12
        if record:
            string_fields = [
                record.get(field_id)
                for field_id in (100, 220, 300, 310, 320, 330, 360, 400, 410)
            ]
            digest = (
                hashlib.sha256(record[BODY]).hexdigest() if BODY in record else None
            )
            headers = "\n".join(record[HEADERS]) if HEADERS in record else None
            values = [get_record_timestamp(record), *string_fields, digest, headers]
        expected.append((line_id, record is None, *values))
    assert_rows(collector.collector_records_decode(spark, folder), expected)


def test_encode_decode_round_trip_preserves_all_fields(spark):
    full_row = (
        "ip",
        0,
        "",
        "值",
        "agent",
        "ref",
        "/",
        "q",
        bytes(range(256)) * 300,
        ["a", "", "é"],
        *"wxyz",
    )
    rows = [full_row, (None, 10**13 - 1, *[None] * 7, [], *[None] * 4)]
    lines_df = encode_records(spark.createDataFrame(rows, RECORD_TYPE)).select("line")
    assert_rows(decode_lines(lines_df).select(RECORD_TYPE.names), rows)


def test_query_string_parsing_matches_reference(spark, folder, hits):
    expected = []
    for line_id, record in hits.items():
        params = parameters(record) or []
        counts = Counter(name for name, _ in params)
        expected += [
            (line_id, name, value, counts[name]) for name, value in dict(params).items()
        ]
    assert_rows(collector.querystring_events(spark, folder), expected)


def test_referrer_classification_matches_reference(spark, folder, hits):
    expected = []
    for line_id, record in hits.items():
        host, label = referrer_host(record), (None, None)
        if host and host == record.get(HOSTNAME, "").lower():
            label = ("internal", None)
        elif host:
            domains = (
                host.split(".", start)[-1] for start in range(host.count(".") + 1)
            )
            matches = [
                collector.KNOWN_HOSTS[domain]
                for domain in domains
                if domain in collector.KNOWN_HOSTS
            ]
            label = (
                (matches[0].medium, matches[0].source_name)
                if matches
                else ("unknown", None)
            )
        expected.append((line_id, host, *label))
    assert_rows(collector.referrer_classify(spark, folder), expected)


def test_session_attribution_matches_reference(spark, folder, hits):
    hits_by_session = defaultdict(list)
    for line_id, record in hits.items():
        params = dict(parameters(record) or [])
        if params.get("e") == "pv" and params.get("sid") and params.get("eid"):
            hits_by_session[params["sid"]].append(
                (get_record_timestamp(record), line_id, referrer_host(record), params)
            )
    sessions_by_date_and_host = defaultdict(list)
    for session_hits in hits_by_session.values():
        start_time, _, host, params = min(session_hits)
        page_views = len({hit[3]["eid"] for hit in session_hits})
        sessions_by_date_and_host[
            (start_time + timedelta(hours=8)).date(), host or "(direct)"
        ].append((page_views, params.get("duid")))
    expected = []
    for group_key, sessions in sessions_by_date_and_host.items():
        page_views, visitors = zip(*sessions)
        expected.append(
            (
                *group_key,
                len(page_views),
                sum(page_views),
                page_views.count(1),
                len(set(filter(None, visitors))),
            )
        )
    assert_rows(collector.web_session_attribution(spark, folder), expected)
