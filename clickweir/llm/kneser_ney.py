"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on Spark.

Each order takes one shuffle and produces one table of sorted hash arrays. The highest order counts n-grams in
the texts. Each task that aggregates a shard emits two records per n-gram to the next lower order: a
continuation count of one for its suffix, and its own count for its context. All counters are additive,
pre-aggregated before each shuffle and sharded by the full n-gram, so frequent words and contexts do not become
hot keys. No pruning is applied.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickweir.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
    to_struct_array,
    text_or_empty,
    with_computed_columns,
)
from clickweir.llm.hash_tables import HashTable, distribute_for_mmap
from clickweir.sources.cluster import get_task_count
from clickweir.sources.file_tasks import Folder
from clickweir.sources.storage import exists, qualify_path

_START, _UNKNOWN, _FIRST_WORD = 0, 1, 2
# In addition to its own count, an n-gram has four context counters: the sum of its successors' counts, and the
# number of successors with a count of 1, 2, and 3 or more.
_CONTEXT_COUNTERS = 4
# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small or too uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SETTINGS_FILE = "model.json"
_COUNTING_BYTES = 2**23
_SCORING_BYTES = 2**22
# A block holds either one batch's packed records for one shard, or a finalized shard's statistics (``tally``).
_BLOCK_DDL = "shard int, records int, columns array<array<binary>>, tally array<bigint>"
_BLOCK = pa.schema(
    {
        "shard": pa.int32(),
        "records": pa.int32(),
        "columns": pa.list_(pa.list_(pa.binary())),
        "tally": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """A trained model's table locations and global statistics."""

    vocabulary: HashTable
    tables: Sequence[HashTable]
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        text_column: str = "text",
        shard_entries: int = 2**20,
    ) -> "NgramModel":
        """Train on the full text of every document and write the model to a new folder shared by all executors.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended; a null text is
        treated as empty. Start tokens pad the context of a text's first tokens. Rows are not deduplicated.
        A model trained on no texts gives every text probability 1. ``shard_entries`` bounds per-task memory.
        """
        spark = docs.sparkSession
        if order < 1:
            raise ValueError("order must be at least 1")
        if exists(spark, folder):
            raise FileExistsError(f"{folder} exists")
        folder = qualify_path(spark, folder)
        texts = docs.select(text_or_empty(text_column).alias("text"))
        vocabulary, num_tokens, vocab_size = _count_words(texts, folder)
        distribute_for_mmap(spark, vocabulary.folder)
        # Even unigrams need this many shards: there are few distinct ones, but every bigram shard emits its own.
        num_shards = max(
            spark.sparkContext.defaultParallelism, ceil(num_tokens / shard_entries)
        )
        widths = [*[1 + _CONTEXT_COUNTERS] * (order - 1), 1]
        tables = [
            HashTable.new(folder, f"{n}-grams", num_shards, width)
            for n, width in enumerate(widths, 1)
        ]
        tables, stats_by_order = _count_ngrams(texts, vocabulary, tables)
        total, n1, n2, *n3_plus = stats_by_order[0]
        discounts = [_estimate_discounts(*stats[1:5]) for stats in stats_by_order]
        model = cls(
            vocabulary,
            tables,
            discounts,
            [total, n1, n2, sum(n3_plus)],
            num_tokens,
            vocab_size,
        )
        Folder.open(folder).write(_SETTINGS_FILE, [json.dumps(asdict(model)).encode()])
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a trained model from ``folder``."""
        settings = json.loads(
            b"".join(Folder.open(qualify_path(spark, folder)).chunks(_SETTINGS_FILE))
        )
        vocabulary, *tables = (
            HashTable(**config)
            for config in (settings["vocabulary"], *settings["tables"])
        )
        return cls(**settings | {"vocabulary": vocabulary, "tables": tables})

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the columns that ``with_perplexity`` adds. Texts must be non-null."""
        ids, counts, token_indices, offsets = _encode_tokens(texts, self.vocabulary)
        stream, positions = _pad_with_start_tokens(
            token_indices, offsets, len(self.tables)
        )
        probabilities = np.full(len(token_indices), 1 / (self.distinct_tokens + 1))
        context_counters = np.array([self.empty_context])
        for counters, discounts in zip(self._counters(ids, stream), self.discounts):
            ngram_counts = counters[positions, 0]
            totals = context_counters[:, 0]
            discounted_counts = ngram_counts - np.array([0, *discounts]).take(
                ngram_counts, mode="clip"
            )
            backoff_mass = sum(
                discount * context_counters[:, k]
                for k, discount in enumerate(discounts, 1)
            )
            np.divide(
                discounted_counts + backoff_mass * probabilities,
                totals,
                out=probabilities,
                where=totals > 0,
            )
            context_counters = counters.take(positions - 1, axis=0)[:, 1:]

        unigram_log_probs = np.log10(
            (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        )
        scores = np.add.reduceat(np.log10(probabilities), offsets[:-1])
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_known=np.diff(lengths_to_offsets((counts > 0)[token_indices])[offsets]),
            base_score=np.add.reduceat(unigram_log_probs[token_indices], offsets[:-1]),
            score=scores,
            perplexity=10 ** (-scores / np.diff(offsets)),
        )

    def _counters(self, ids: np.ndarray, stream: np.ndarray) -> Iterator[np.ndarray]:
        """For each order, yield the counters of the n-gram ending at each position in the stream."""
        hashes = _hash_ngrams([ids])
        yield self.tables[0].look_up(hashes).take(stream, axis=0)
        hashes, word_ids = hashes[stream], ids[stream]
        for table in self.tables[1:]:
            hashes = _extend_hashes(np.roll(hashes, 1), word_ids)
            yield table.look_up(hashes)


def with_perplexity(
    docs: DataFrame, model: NgramModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text under the model) and ``perplexity`` columns.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability
    under a unigram model with add-one smoothing. A null or empty text is scored as a single end token, and
    all out-of-vocabulary words map to one unknown token. Workers memory-map the model files, so scoring needs
    no shuffle.
    """
    for table in (model.vocabulary, *model.tables):
        distribute_for_mmap(docs.sparkSession, table.folder)
    ddl = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    return with_computed_columns(
        docs, text_or_empty(text_column), model.score, ddl, _SCORING_BYTES
    )


def _estimate_discounts(*counts_of_counts: int) -> Sequence[float]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with a count of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, 1))
    estimates = [
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct tokens, each token's index into them, and each text's token offset.

    The end token is the empty string after an appended space, so it cannot collide with a real word.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_rtrim_whitespace(texts.cast(pa.string())), "", " "
    )
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return (
        np.fromiter(hashes, np.uint64),
        encoded.indices.to_numpy(),
        lengths_to_offsets(words.value_lengths().to_numpy()),
    )


def _encode_tokens(texts: pa.Array, vocabulary: HashTable) -> tuple[np.ndarray, ...]:
    """Like ``_tokenize``, but return each distinct token's id and training count, with the start token at index 0."""
    hashes, token_indices, offsets = _tokenize(texts)
    ids, counts = vocabulary.look_up(hashes).T
    return (
        np.append(_START, np.where(counts > 0, ids, _UNKNOWN)),
        np.append(0, counts),
        token_indices + 1,
        offsets,
    )


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original tokens' positions."""
    positions = np.arange(len(ids)) + np.repeat(
        np.arange(1, len(offsets)) * (order - 1), np.diff(offsets)
    )
    stream = np.full(positions[-1] + 1, _START)
    stream[positions] = ids
    return stream, positions


def _extend_hashes(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word, using the SplitMix64 mixing constants."""
    mixed = hashes + ids.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def _hash_ngrams(word_ids: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(word_ids[0]), np.uint64)
    for ids in word_ids:
        hashes = _extend_hashes(hashes, ids)
    return hashes


def _count_words(texts: DataFrame, folder: str) -> tuple[HashTable, int, int]:
    """Build the vocabulary of token ids and counts. Return it with the total and distinct token counts.

    Ids are assigned by frequency within a shard and interleaved across shards, so frequent words get small ids.
    """
    table = HashTable.new(
        folder, "words", get_task_count(texts.sparkSession), width=2, whole_hashes=True
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, token_indices, _ in map(
                _tokenize, iter_slices(batch["text"], _COUNTING_BYTES)
            ):
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "count": np.bincount(token_indices)}
                )

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        hashes = rows["hash"].to_numpy().view(np.uint64)
        sort_idx = np.argsort(hashes)
        counts = rows["count"].to_numpy()[sort_idx]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        table.write_shard(
            shard,
            hashes[sort_idx],
            [_FIRST_WORD + ranks * table.shards + shard, counts],
        )
        return pa.table(
            {"shard": [shard], "tokens": [counts.sum()], "words": [len(counts)]}
        )

    partial_counts = texts.mapInArrow(count_batches, "hash bigint, count bigint")
    sharded = partial_counts.withColumn(
        "shard", expr(f"int((hash & {2**32 - 1}) % {table.shards})")
    )
    totals = (
        sharded.repartitionById(table.shards, "shard")
        .groupBy("shard", "hash")
        .agg(F.sum("count").alias("count"))
    )
    stats = (
        totals.groupBy("shard")
        .applyInArrow(write_shard, "shard bigint, tokens bigint, words bigint")
        .collect()
    )
    table = table.with_written(row.shard for row in stats)
    return table, sum(row.tokens for row in stats), sum(row.words for row in stats)


def _count_ngrams(
    texts: DataFrame, vocabulary: HashTable, tables: list[HashTable]
) -> tuple[list[HashTable], list[list[int]]]:
    """Populate the tables. Return them with each order's total count and counts of counts (1 to 4, and 5+)."""
    order = len(tables)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], _COUNTING_BYTES):
                ids, _, token_indices, offsets = _encode_tokens(chunk, vocabulary)
                stream, positions = _pad_with_start_tokens(
                    ids[token_indices], offsets, order
                )
                word_ids = [stream[positions - lag] for lag in reversed(range(order))]
                yield pa.RecordBatch.from_pylist(
                    _pack_blocks(tables[-1], word_ids, [np.ones_like(positions)]),
                    _BLOCK,
                )

    def aggregate_order(blocks: DataFrame, n: int) -> DataFrame:
        by_shard = blocks.repartitionById(tables[n - 1].shards, "shard").groupBy(
            "shard"
        )
        return by_shard.applyInArrow(
            lambda rows: _finalize_shard(rows, tables[:n]), _BLOCK_DDL
        )

    blocks = texts.mapInArrow(count_batches, _BLOCK_DDL)
    for n in range(order, 0, -1):
        blocks = aggregate_order(blocks, n)
    shard_stats = np.array(
        [row.tally for row in blocks.select("tally").collect()], np.int64
    ).reshape(-1, 8)
    stats_by_order = [shard_stats[shard_stats[:, 0] == n] for n in range(1, order + 1)]
    tables = [
        table.with_written(stats[:, 1].tolist())
        for table, stats in zip(tables, stats_by_order)
    ]
    return tables, [stats[:, 2:].sum(axis=0).tolist() for stats in stats_by_order]


def _finalize_shard(rows: pa.Table, tables: list[HashTable]) -> pa.Table:
    """Aggregate and write one shard of the last table. Return lower-order blocks and all statistics so far."""
    n = len(tables)
    table = tables[-1]
    shard = rows["shard"][0].as_py()
    blocks = rows.to_pylist()
    output = [block for block in blocks if block["tally"]]
    if columns := _unpack_blocks([block for block in blocks if block["records"]], n):
        hashes = _hash_ngrams(columns[:n])
        sort_idx = _approx_argsort(hashes)
        first_idx, counters = _sum_by_hash(
            hashes, columns[n:], sort_idx[np.argsort(hashes[sort_idx], kind="stable")]
        )
        table.write_shard(shard, hashes[first_idx], counters)
        counts = counters[0][counters[0] > 0]
        word_ids = [ids[first_idx[counters[0] > 0]] for ids in columns[:n]]
        del columns, hashes, sort_idx, counters
        counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        output.append(
            {"shard": shard, "tally": [n, shard, counts.sum(), *counts_of_counts]}
        )
        if n > 1:
            output += _pack_blocks(
                tables[-2],
                word_ids[1:],
                [np.ones_like(counts)] + [None] * _CONTEXT_COUNTERS,
            )
            output += _pack_blocks(
                tables[-2],
                word_ids[:-1],
                [None, counts, counts == 1, counts == 2, counts > 2],
            )
    return pa.Table.from_pylist(output, _BLOCK)


def _approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by the high bits only, packing each key's index into the low bits: sort is far faster than argsort."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    return (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)


def _sum_by_hash(
    hashes: np.ndarray, counters: list, sort_idx: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the first record index and the counter sums for each run of equal hashes in ``sort_idx`` order."""
    starts = find_run_starts(hashes[sort_idx])
    sums = [
        None if col is None else np.add.reduceat(col[sort_idx], starts, dtype=np.int64)
        for col in counters
    ]
    return sort_idx[starts], sums


def _pack_blocks(
    table: HashTable, word_ids: list[np.ndarray], counters: list[np.ndarray | None]
) -> list[dict]:
    """Pre-aggregate n-grams and pack them by shard, in about four bytes each. A ``None`` counter is all zeros.

    Records are sorted by their first word id, which is delta-encoded, and each byte plane of each column is
    compressed separately.
    """
    hashes = _hash_ngrams(word_ids)
    shards = table.shard_of(hashes)
    hash_bits = 64 - int(word_ids[0].max(initial=1)).bit_length()
    sort_idx = _approx_argsort(
        word_ids[0].view(np.uint64) << hash_bits | hashes >> (64 - hash_bits)
    )
    first_idx, counters = _sum_by_hash(
        hashes, counters, sort_idx[np.argsort(shards[sort_idx], kind="stable")]
    )
    shards, leading_ids, *suffix_ids = (
        column[first_idx] for column in (shards, *word_ids)
    )
    starts = find_run_starts(shards)
    deltas = np.diff(leading_ids, prepend=0)
    deltas[starts] = leading_ids[starts]
    planes = [_split_byte_planes(column) for column in (deltas, *suffix_ids, *counters)]
    codec = pa.Codec("zstd")
    return [
        {
            "shard": int(shards[start]),
            "records": int(end - start),
            "columns": [
                [codec.compress(plane[start:end], asbytes=True) for plane in column]
                for column in planes
            ],
        }
        for start, end in zip(starts, [*starts[1:], len(shards)])
    ]


def _split_byte_planes(column: np.ndarray | None) -> list[np.ndarray]:
    bit_width = 0 if column is None else int(column.max(initial=0)).bit_length()
    return [(column >> shift).astype(np.uint8) for shift in range(0, bit_width, 8)]


def _unpack_blocks(blocks: list[dict], n: int) -> list[np.ndarray]:
    """Decode blocks into ``n`` word id columns, followed by counter columns in the narrowest dtype that fits."""
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets([block["records"] for block in blocks])
    columns = []
    for packed in zip(*(block["columns"] for block in blocks)):
        width = next(size for size in (1, 2, 4, 8) if size >= max(map(len, packed)))
        column = np.zeros((offsets[-1], width), np.uint8)
        for planes, start, end in zip(packed, offsets, offsets[1:]):
            for byte_idx, plane in enumerate(planes):
                column[start:end, byte_idx] = np.frombuffer(
                    codec.decompress(plane, end - start), np.uint8
                )
        columns.append(column.view(f"<u{width}").ravel())
    columns[:n] = [ids.astype(np.int64) for ids in columns[:n]]
    for start, end in zip(offsets, offsets[1:]):
        np.cumsum(columns[0][start:end], out=columns[0][start:end])
    return columns
