"""All credentials in this file are fake test data."""

import re
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from clickweir.llm.queries import read_table, secret_findings
from clickweir.llm.secret_scan import DEFAULT_RULES, redact_secrets, with_secrets
from clickweir.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "k", "abk", "kab", "é", ".", "[ab]", "[^a]", r"\b", "(?=a)", ""]
    ),
    lambda subpatterns: st.builds("{}{}".format, subpatterns, subpatterns)
    | st.builds("({}|{})".format, subpatterns, subpatterns)
    | st.builds("(?i:{})".format, subpatterns)
    | st.builds(
        "(?:{}){}".format,
        subpatterns,
        st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{4}"]),
    ),
    max_leaves=8,
)


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        doc_id,
        *(serialized_spans.count(kind) for kind, *_ in BASE_RULES),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_findings_matches_full_scan(spark, tables, tmp_path):
    texts_with_secrets = [
        '😀 API_KEY\' :  "abc.def" apikey=12345 PassWd=123456',
        "token=a token=secret=abcdef ſecret=abcdefg toKen=abcdefg",
        f"AKIA{'X' * 15} AKIAAKIA{'7' * 12} akia{'X' * 20}",
        f"{'a' * 23} {'0' * 24}G{'f' * 50_000} secret:{'1' * 30}",
    ]
    rows = collect_rows(read_table(spark, tables, "documents").select("doc_id", "text"))
    rows += [(None, text) for text in EDGE_CASE_TEXTS + texts_with_secrets * 2]
    documents(spark, rows).withColumn("secrets", lit(1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        secret_findings(spark, str(tmp_path)), [reference_scan(*row) for row in rows]
    )


def test_detects_known_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
        "jwt": f"eyJ{'x' * 9}.eyJ{'y' * 9}.zzz",
        "bearer": "Authorization: Bearer " + "x" * 20,
        "url_password": "postgres://nobody:madeup@",
    }
    result_df = with_secrets(
        documents(spark, [(1, f"é {text} end") for text in samples.values()])
    )
    assert_rows(
        result_df.select(inline("secrets")),
        [(kind, 2, 2 + len(text)) for kind, text in samples.items()],
    )


def test_only_hex_rule_requires_full_scan():
    queries = {
        rule.kind: build_trigram_query(re.compile(rule.pattern, re.ASCII))
        for rule in DEFAULT_RULES
    }
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]
    texts = pa.array(["a ToKeN", "tok", "en", "", "api_key", "plain prose"])
    assert TrigramIndex(texts, queries["assign"].trigrams()).candidates(
        queries["assign"]
    ).tolist() == [0, 4]


@settings(max_examples=400, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from([*"aAbBkKé ", "abk", "kab"]), max_size=8).map("".join)
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(re.compile(pattern))
    candidates = TrigramIndex(
        pa.array(texts, pa.string()), query.trigrams()
    ).candidates(query)
    assert {i for i, text in enumerate(texts) if re.search(pattern, text)} <= set(
        candidates
    )


def test_redacts_overlapping_matches_and_preserves_clean_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, f'token = "{"ab" * 20}" and é AKIA{"Z" * 16}.'),
    ]
    expected = [*enumerate(EDGE_CASE_TEXTS), (9, '[REDACTED]" and é [REDACTED].')]
    assert_rows(redact_secrets(documents(spark, rows)), expected)
    assert redact_secrets(documents(spark, [])).collect() == []
