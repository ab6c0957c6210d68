"""Boolean trigram queries for regular expressions, and an inverted index to evaluate them.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a necessary
condition: every text that the expression matches satisfies it. Trigrams are three case-folded ASCII
characters; anything else in an expression only makes its query less selective.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweir.llm.arrays import to_bytes_and_offsets, sorted_distinct

_MAX_EXACT_STRINGS = 32
# With Unicode case folding, these letters also match non-ASCII characters.
_UNICODE_FOLDING_LETTERS = frozenset("iks")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                term.trigrams() if isinstance(term, TrigramQuery) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query that every text matching the pattern satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(False, terms)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a subpattern's set of exact strings to a query, or return an existing query unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> set[str] | TrigramQuery:
    conjuncts, exact_strings = [], {""}
    for opcode, value in nodes:
        node_result = _analyze_node(opcode, value, flags)
        if isinstance(node_result, TrigramQuery):
            conjuncts += [exact_strings, node_result]
            exact_strings = {""}
            continue
        if len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            suffixes = {text[-2:] for text in exact_strings}
            exact_strings = (
                suffixes
                if len(suffixes) * len(node_result) <= _MAX_EXACT_STRINGS
                else {""}
            )
        exact_strings = {
            prefix + suffix for prefix in exact_strings for suffix in node_result
        }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(opcode: object, value: object, flags: int) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)], flags)
        case syntax.IN:
            return _analyze_char_class(value, flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value, flags)
        case syntax.SUBPATTERN:
            _, added_flags, removed_flags, body = value
            return _analyze_sequence(body, (flags | added_flags) & ~removed_flags)
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch, flags) for branch in value[1]]
            is_exact = all(isinstance(branch, set) for branch in branches)
            return (
                set().union(*branches)
                if is_exact
                else _any_of(map(_as_query, branches))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_node(syntax.BRANCH, (None, [[], body]), flags)
            prefix = _analyze_sequence(list(body) * min(min_repeats, 3), flags)
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
    return MATCH_ALL


def _analyze_char_class(members: list[tuple], flags: int) -> set[str] | TrigramQuery:
    code_points = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = value if opcode == syntax.RANGE else (value, value)
        if high > 0x7F:
            return MATCH_ALL
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    folds_unicode = flags & re.IGNORECASE and flags & re.UNICODE
    is_wildcard = len(characters) > _MAX_EXACT_STRINGS // 4 or (
        folds_unicode and characters & _UNICODE_FOLDING_LETTERS
    )
    return MATCH_ALL if is_wildcard else characters


class TrigramIndex:
    """Inverted index from each requested trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[str]) -> None:
        data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
        target_codes = np.array(
            [_encode_trigram(trigram) for trigram in trigrams], np.int64
        )
        is_target_prefix = np.zeros(2**16, bool)
        is_target_prefix[target_codes >> 8] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_target_prefix[bigrams])
        codes = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        is_target = np.isin(codes, target_codes)
        positions = positions[is_target]
        codes = codes[is_target]
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        self._size = len(texts)
        self._postings = sorted_distinct(
            (codes << 32 | text_indices)[positions + 3 <= offsets[text_indices + 1]]
        )

    def candidates(self, query: TrigramQuery | str) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, by intersection and union of posting lists."""
        if isinstance(query, str):
            start, end = np.searchsorted(
                self._postings,
                [_encode_trigram(query) << 32, (_encode_trigram(query) + 1) << 32],
            )
            return self._postings[start:end] & 0xFFFFFFFF
        if not query.terms:
            return np.arange(self._size)
        return reduce(
            np.intersect1d if query.needs_all else np.union1d,
            map(self.candidates, query.terms),
        )


def _encode_trigram(trigram: str) -> int:
    return int.from_bytes(trigram.encode("ascii"))
