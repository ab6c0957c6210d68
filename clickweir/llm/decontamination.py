"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. A window shared by a document and a benchmark
item has the same fingerprint in both, and adjacent windows usually share a fingerprint, so a fraction of a
document's k-grams is enough to find every shared span of the guaranteed length. Each hit is then expanded to
its surrounding windows, which are checked for an exact match. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
)

from clickweir.functions.text import ascii_lower
from clickweir.llm.arrays import text_or_empty, temp_column_name
from clickweir.llm.joins import Lookup, broadcast_if_small, row_key
from clickweir.operators.projection import with_computed_once
from clickweir.sources.scratch import materialize

# ASCII letters and digits, plus all non-ASCII characters.
_WORD = r"[a-z\x{80}-\x{10FFFF}0-9A-Z]+"
_BLOCK_WORDS = 512
# Maximum number of buckets for the ids of items that share a window, such as a common instruction prefix.
_ITEM_LISTS = 256
# A fingerprint's word index in the Bloom filter (about a million words) and its bit mask within that word.
_BLOOM_WORD = f"fingerprint & {2**20 - 1} AS sieve_word"
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
    for shift in (20, 26, 32)
)
_NO_HASH = f"{2**63 - 1}L"


@dataclass(frozen=True)
class _Winnowing:
    """A fingerprinting scheme that detects every shared sequence of ``guarantee`` words."""

    guarantee: int
    gram_words: int

    @property
    def width(self) -> int:
        """The number of k-grams in a window of ``guarantee`` words."""
        return self.guarantee - self.gram_words + 1

    def grams_sql(self, word_hashes: Sequence[str]) -> list[str]:
        """Build a SQL hash expression for each k-gram in a sequence of word hashes."""
        grams = zip(*(word_hashes[start:] for start in range(self.gram_words)))
        return [f"xxhash64({self.guarantee}, {', '.join(gram)})" for gram in grams]

    def opening_sql(self, words_sql: str) -> str:
        """Build the SQL expression for the fingerprint of the first window in an array of words."""
        return _least_sql(
            self.grams_sql(
                [f"xxhash64(get({words_sql}, {i}))" for i in range(self.guarantee)]
            )
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of benchmark windows, their item ids, and the fingerprints used to look them up.

    ``sieve`` is a bounded-size Bloom filter of the fingerprints. It is always broadcast, so few fingerprints
    from clean documents are shuffled even when the benchmark is too large to broadcast. Shuffle joins are
    salted to avoid skew from passages that appear in many documents.
    """

    windows: Lookup
    fingerprints: Lookup
    sieve: DataFrame
    schemes: tuple[_Winnowing, ...]
    window_words: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        window_words: int = 10,
        gram_words: int = 5,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> "BenchmarkIndex":
        """Index every sliding window of ``window_words`` words in each item. Shorter items form one window.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items without
        words are ignored. Short windows are fingerprinted by their first 1, 2, 4, ... words, and each prefix
        length in use costs another pass over the documents. ``gram_words`` trades the number of fingerprints
        against the number of false-positive candidates, and does not affect the result.
        """
        if min(window_words, gram_words) < 1:
            raise ValueError("windows and grams need at least one word")
        texts_df = items.select(
            col(id_column).alias("item"), col(text_column).alias("text")
        )
        tokenized_df = with_computed_once(texts_df, words=_words("text")).filter(
            "size(words) > 0"
        )
        starts_sql = f"sequence(1, greatest(1, size(words) - {window_words - 1}))"
        windows_df = tokenized_df.selectExpr(
            "item",
            f"explode(transform({starts_sql}, i -> concat_ws(' ', slice(words, i, {window_words})))) AS window",
        )
        by_window_bucket = windows_df.groupBy(
            "window", expr(f"pmod(hash(item), {_ITEM_LISTS}) AS part")
        )
        windows = Lookup.of(
            by_window_bucket.agg(expr("sort_array(collect_set(item)) AS items")).drop(
                "part"
            ),
            "window",
        )
        lengths_df = windows.table.selectExpr("split(window, ' ') AS words").selectExpr(
            "words",
            "size(words) AS length",
            f"if(length = {window_words}, length, shiftleft(1, len(bin(length)) - 1)) AS guarantee",
        )
        guarantees = [
            row.guarantee for row in lengths_df.select("guarantee").distinct().collect()
        ]
        schemes = tuple(
            _Winnowing(n_words, min(gram_words, n_words))
            for n_words in sorted(guarantees or [window_words])
        )
        cases_sql = " ".join(
            f"WHEN {scheme.guarantee} THEN {scheme.opening_sql('words')}"
            for scheme in schemes
        )
        by_fingerprint = lengths_df.groupBy(
            expr(f"CASE guarantee {cases_sql} END AS fingerprint")
        )
        fingerprints = Lookup.of(
            by_fingerprint.agg(collect_set("length").alias("lengths")), "fingerprint"
        )
        bloom_df = fingerprints.table.groupBy(expr(_BLOOM_WORD)).agg(
            expr(f"bit_or({_BLOOM_MASK}) AS bits")
        )
        return cls(
            windows,
            fingerprints,
            broadcast(materialize(bloom_df)),
            schemes,
            window_words,
        )

    def occurrences(self, texts_df: DataFrame) -> DataFrame:
        """Find all window matches in rows of ``key`` and ``text``, returning key, start, length and items.

        The items of a single match may be split across several rows.
        """
        hits_df = self._winnowed(texts_df, self.schemes[0])
        for scheme in self.schemes[1:]:
            hits_df = hits_df.unionByName(self._winnowed(texts_df, scheme))
        hits_df = (
            hits_df.selectExpr("*", _BLOOM_WORD)
            .join(self.sieve, "sieve_word")
            .filter(f"({_BLOOM_MASK}) & ~bits = 0")
        )
        candidates_sql = """flatten(transform(lengths, length -> transform(
            filter(sequence(0, runs - 1), shift -> shift + length <= size(words)),
            shift -> struct(first + shift, length, concat_ws(' ', slice(words, shift + 1, length))))))"""
        hits_df = self.fingerprints.matched(
            hits_df.drop("sieve_word", "bits"), salt_by="key"
        )
        hits_df = with_computed_once(hits_df, words=split("context", " "))
        candidates_df = hits_df.selectExpr(
            "key", f"inline_outer({candidates_sql}) AS (start, length, window)"
        )
        return self.windows.matched(candidates_df, salt_by="key").drop("window")

    def _winnowed(self, texts_df: DataFrame, scheme: _Winnowing) -> DataFrame:
        """Return each fingerprint with the start (``first``), count (``runs``) and words of its candidate windows.

        Texts are split into overlapping blocks to bound row size, then exploded to one row per window. This
        keeps the sliding window in codegen, which is much faster than evaluating a lambda per word.
        """
        context_words = scheme.width + self.window_words - 1
        df = with_computed_once(texts_df, words=_words("text")).filter(
            size("words") >= scheme.guarantee
        )
        blocks_sql = f"""transform(sequence(0, size(words) - {scheme.guarantee}, {_BLOCK_WORDS}),
                               start -> struct(start, slice(words, start + 1, {_BLOCK_WORDS + context_words})))"""
        df = df.selectExpr("key", f"inline_outer({blocks_sql}) AS (start, words)")
        df = with_computed_once(
            df, hashes=expr("transform(words, word -> xxhash64(word))")
        )
        last_start_sql = f"least({_BLOCK_WORDS - 1}, size(words) - {scheme.guarantee})"
        df = df.selectExpr("*", f"explode_outer(sequence(0, {last_start_sql})) AS run")

        hashes = [
            f"coalesce(get(hashes, run + {offset}), 0)"
            for offset in range(-1, scheme.guarantee)
        ]
        grams = {
            f"gram{i}": expr(gram) for i, gram in enumerate(scheme.grams_sql(hashes))
        }
        outgoing, *overlap, incoming = grams
        # The leftmost minimum changes when it leaves the window or a smaller k-gram hash enters.
        is_new_min = f"run = 0 OR {outgoing} <= {_least_sql(overlap)} OR {incoming} < {_least_sql(overlap)}"
        fingerprint_sql = f"explode(if({is_new_min}, array({_least_sql([*overlap, incoming])}), NULL)) AS fingerprint"
        return df.withColumns(grams).selectExpr(
            "key",
            fingerprint_sql,
            "start + run AS first",
            f"{scheme.width} AS runs",
            f"concat_ws(' ', slice(words, run + 1, {context_words})) AS context",
        )


def _least_sql(hashes: Sequence[str]) -> str:
    return f"least({', '.join(hashes)}, {_NO_HASH})" if hashes else _NO_HASH


def _words(text_column: str) -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty(text_column)), lit(_WORD), 0)


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column).alias("key"), col(text_column).alias("text")
    )


def detect_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_hit``, sorted distinct matching ``items``, and ``spans``.

    A word counts as a hit if it falls within a matched window. Spans are maximal runs of hit words, given as
    zero-based, end-exclusive word positions. Null text has no words. Rows with null or duplicate ids are
    evaluated independently on their own text. Items with a null id count towards hits but are not listed.
    Other columns are not returned.
    """
    matches = index.occurrences(
        _select_keyed_texts(docs, id_column, text_column)
    ).groupBy("key")
    matches = matches.agg(
        expr("collect_set(struct(start, length)) AS windows"),
        expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
    )
    positions_sql = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    matches = with_computed_once(
        matches, hit=expr(f"sort_array(array_distinct({positions_sql}))")
    ).selectExpr(
        "key",
        "size(hit) AS n_hit",
        "items",
        """zip_with(
            filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1),
            filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1),
            (first, last) -> struct(first AS start, last + 1 AS end)) AS spans""",
    )
    word_counts_df = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column).alias("key"),
        regexp_count(text_or_empty(text_column), lit(_WORD))
        .cast("bigint")
        .alias("n_words"),
    )
    return word_counts_df.join(matches, "key", "left").select(
        col("id").alias(id_column),
        "n_words",
        expr("bigint(coalesce(n_hit, 0)) AS n_hit"),
        expr("coalesce(items, array()) AS items"),
        expr("coalesce(spans, array()) AS spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    index: BenchmarkIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows containing a benchmark window. Other rows, including null and empty texts, are unchanged."""
    join_key = temp_column_name()
    contaminated_keys = index.occurrences(
        _select_keyed_texts(docs, id_column, text_column)
    ).select(col("key").alias(join_key))
    keyed_df = docs.withColumn(join_key, row_key(id_column, text_column))
    return keyed_df.join(
        broadcast_if_small(contaminated_keys.distinct()), join_key, "left_anti"
    ).drop(join_key)
