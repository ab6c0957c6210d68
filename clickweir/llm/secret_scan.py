"""Secret detection and redaction using a trigram inverted index.

The index is partitioned by document, as in sharded search engines: each task indexes its own input, so posting
lists are never shuffled and common trigrams do not become hot keys. A rule's regex runs only on the candidates
selected by its trigram query; a rule with no required trigrams runs on every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from clickweir.llm.arrays import text_or_empty, temp_column_name, with_computed_columns
from clickweir.llm.trigrams import TrigramIndex, build_trigram_query

_SLICE_BYTES = 2**22
Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports leftmost, non-overlapping matches whose ``group`` is at least ``min_length`` long.

    Character classes and case folding in the pattern are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        """Yield ``(kind, start, end)`` for each match, spanning the entire match rather than just ``group``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span()


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"\b[a-z][a-z0-9+]{1,15}://[^\s/:@]++:[^\s/@]++@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._queries = [
            (rule, build_trigram_query(re.compile(rule.pattern, re.ASCII)))
            for rule in rules
        ]
        self._trigrams = set().union(*(query.trigrams() for _, query in self._queries))

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the matched spans for each text, sorted by start offset and then rule order."""
        index = TrigramIndex(texts, self._trigrams)
        text_list = texts.to_pylist()
        spans_by_row = [[] for _ in text_list]
        for rule, query in self._queries:
            for row_index in index.candidates(query).tolist():
                spans_by_row[row_index] += rule.spans(text_list[row_index])
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the kind, start and exclusive end of each match in the full text.

    Offsets are in code points. Matches are sorted by start offset and then rule order, and matches from
    different rules may overlap. A null text produces an empty array.
    """
    scanner = _SecretScanner(rules)
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_computed_columns(
        docs,
        text_or_empty(text_column),
        lambda texts: list(zip(scanner.scan(texts))),
        schema,
        _SLICE_BYTES,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_column: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each match with ``mask``, merging overlaps. Nulls and texts without matches are unchanged."""
    scanner = _SecretScanner(rules)
    redacted_column = temp_column_name()

    def redact(texts: pa.Array) -> list[tuple[str | None]]:
        scan_results = zip(texts, scanner.scan(texts))
        return [
            (_redact_spans(text.as_py(), spans, mask) if spans else None,)
            for text, spans in scan_results
        ]

    scanned = with_computed_columns(
        docs,
        text_or_empty(text_column),
        redact,
        f"{redacted_column} string",
        _SLICE_BYTES,
    )
    return scanned.withColumn(text_column, coalesce(redacted_column, text_column)).drop(
        redacted_column
    )


def _redact_spans(text: str, spans: list[Span], mask: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
