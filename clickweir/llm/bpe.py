"""Byte-pair encoding (BPE) with forced-boundary splitting, and the matching decoder.

Two adjacent bytes can merge only if they are adjacent in some vocabulary token. Any other byte pair is a
guaranteed token boundary, regardless of context. Words are split at these boundaries into short, frequently
repeated fragments. Each batch's fragments are deduplicated, encoded independently, and concatenated.
"""

import heapq
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from clickweir.llm.arrays import (
    to_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
    to_struct_array,
    text_or_empty,
    with_computed_columns,
)

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_UNICODE_TO_BYTE = {0x100 + i: byte for i, byte in enumerate(_OTHER_BYTES)}
# UTF-8 lead bytes covering all ASCII and non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  a\n\nprobe,\n of 12 cuts.\nÉtat\t x "

# A symbol is a byte value, plus this offset if it is the last byte of a word.
_WORD_END = 256
_NO_MERGE = 2**31
_MAX_VECTORIZED_SYMBOLS = 64
_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class _PreTokenizer:
    """Splits texts into words using a tokenizer file's normalizer and pre-tokenizer."""

    normalizer: normalizers.Normalizer | None
    pre_tokenizer: pre_tokenizers.PreTokenizer
    added_tokens: re.Pattern
    opens_chunk: np.ndarray

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe word boundaries and return the chunks and each text's first chunk index.

        Splits occur before the last space of a whitespace run, and before a comma or period after a letter.
        """
        data, offsets = to_bytes_and_offsets(texts)
        before, after = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(before)] = (
            (before == ord(" ")) | (before == ord("\n"))
        ) & self.opens_chunk[after]
        is_boundary[1:-1] |= (
            (before >= ord("a"))
            & (before <= ord("z"))
            & ((after == ord(",")) | (after == ord(".")))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def of(self, chunk: str) -> list[str]:
        """Return a chunk's words in the byte-level alphabet. Added tokens are marked by a leading space."""
        words = []
        for i, part in enumerate(self.added_tokens.split(chunk)):
            if i % 2:
                words.append(f" {part}")
            else:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                words += [word for word, _ in self.pre_tokenizer.pre_tokenize_str(part)]
        return words


@dataclass(frozen=True)
class _MergeRules:
    """Merge rules indexed by rank: ``pairs`` holds ``left << 32 | right`` and ``results`` the merged id."""

    pairs: np.ndarray
    results: np.ndarray

    def apply(self, ids: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
        """Encode fragments given as a flat array of symbol ids and their lengths.

        Short fragments are vectorized: each iteration applies every fragment's lowest-rank, leftmost merge.
        Long fragments would need too many iterations, so they use a heap.
        """
        ids = ids.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > _MAX_VECTORIZED_SYMBOLS
        self._merge_in_lockstep(
            ids, np.flatnonzero(np.repeat(~is_long, lengths)), lengths[~is_long]
        )
        if is_long.any():
            pair_ranks = dict(zip(self.pairs.tolist(), range(len(self.pairs))))
            for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
                ids[start:end] = self._merged_by_heap(
                    ids[start:end].tolist(), pair_ranks
                )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0].astype(np.int32)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = pc.index_in(pa.array(left << 32 | right), pa.array(self.pairs))
        return ranks.cast(pa.int64()).fill_null(_NO_MERGE).to_numpy()

    def _merge_in_lockstep(
        self, ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the fragments at ``positions`` in place, marking consumed symbols with -1."""
        ranks = np.full(len(positions), _NO_MERGE)
        stale_idx = np.arange(len(positions) - 1)
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            ranks[stale_idx] = self._ranks(
                ids[positions[stale_idx]], ids[positions[stale_idx + 1]]
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            rank, merge_idx = np.divmod(
                np.minimum.reduceat(ranks << 31 | np.arange(len(ranks)), offsets[:-1]),
                2**31,
            )
            can_merge = rank < _NO_MERGE
            merge_idx = merge_idx[can_merge]
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self.results[rank[can_merge]],
                -1,
            )
            is_active = np.repeat(can_merge, lengths)
            is_stale = np.zeros(len(positions), bool)
            is_active[merge_idx + 1] = False
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[can_merge] - 1
            stale_idx = np.flatnonzero(is_stale[is_active][:-1])

    def _merged_by_heap(self, ids: list[int], pair_ranks: dict[int, int]) -> list[int]:
        """Merge one fragment using a heap and return its ids, with -1 for consumed symbols."""
        size = len(ids)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def get_rank(pos: int) -> int | None:
            is_pair = pos >= 0 and next_pos[pos] < size
            return (
                pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]]) if is_pair else None
            )

        heap = sorted(
            (rank, pos) for pos in range(size) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = int(self.results[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return ids


@dataclass(frozen=True)
class BpeTokenizer:
    """A byte-level BPE tokenizer for Arrow arrays, with optional end-of-word suffixes."""

    words: _PreTokenizer
    merges: _MergeRules
    symbol_ids: np.ndarray
    joinable: np.ndarray
    added_ids: dict[str, int]
    spellings: pa.Array
    decodes_bytes: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver.

        Output matches that library without added special tokens, truncation or padding. Its normalizer and
        pre-tokenizer are reused directly because their Unicode tables define word boundaries. Raises
        ValueError for unsupported configurations.
        """
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        _check_tokenizer_supported(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        can_start_chunk = np.ones(256, bool)
        can_start_chunk[
            _WHITESPACE_LEAD_BYTES + [content.encode()[0] for content in added_tokens]
        ] = False
        added_pattern = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        splitter = _PreTokenizer(
            hf_tokenizer.normalizer,
            hf_tokenizer.pre_tokenizer,
            re.compile(f"({added_pattern})"),
            can_start_chunk,
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        chunks = splitter.chunks(pa.array([probe]))[0].to_pylist()
        if splitter.of(probe) != [
            word for chunk in chunks for word in splitter.of(chunk.decode())
        ]:
            raise ValueError(
                "the pre-tokenizer forms words across white space or punctuation"
            )

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        merges = _MergeRules(
            np.array(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in rules],
                np.int64,
            ),
            np.array([vocabulary[left + right] for left, right in rules], np.int64),
        )
        bytes_to_id = {
            _token_to_bytes(token): token_id for token, token_id in vocabulary.items()
        }
        symbol_ids = np.array(
            [
                bytes_to_id[bytes([byte]) + end]
                for end in (b"", suffix.encode())
                for byte in range(256)
            ]
        )
        decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if decodes_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        token_bytes = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        added_ids = {
            f" {content}": token_id for content, token_id in added_tokens.items()
        }
        adjacency = _build_symbol_adjacency(list(bytes_to_id), suffix.encode())
        return cls(
            splitter,
            merges,
            symbol_ids,
            adjacency,
            added_ids,
            token_bytes,
            decodes_bytes,
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode non-null texts as lists of token ids."""
        return _encode_and_concat(self._encode_chunks, *self.words.chunks(texts))

    def decode(self, ids: pa.ListArray | pa.LargeListArray) -> pa.Array:
        """Decode non-null lists of token ids to text, skipping null and unknown ids.

        A byte-level decoder restores the original bytes; without one, token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = pa.scalar(b"" if self.decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        if self.decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        words, offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            words += self.words.of(chunk.decode(errors="replace"))
            offsets.append(len(words))
        return _encode_and_concat(
            self._encode_words, pa.array(words, pa.large_string()), np.array(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        is_added = pc.starts_with(words, " ")
        regular_words = words.filter(pc.invert(is_added))
        offsets = lengths_to_offsets(pc.utf8_length(regular_words).to_numpy())
        symbols = np.frombuffer(
            _token_to_bytes(to_bytes_and_offsets(regular_words)[0].tobytes().decode()),
            np.uint8,
        ).astype(np.uint16)
        symbols[offsets[1:] - 1] += _WORD_END
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[symbols[:-1], symbols[1:]]
        boundaries = np.flatnonzero(is_boundary)
        encoded = _encode_and_concat(
            self._encode_fragments,
            to_binary_array(symbols, boundaries),
            np.searchsorted(boundaries, offsets),
        )
        added_ids = pa.array(
            [[self.added_ids[word]] for word in words.filter(is_added).to_pylist()],
            encoded.type,
        )
        concat_order = np.argsort(
            is_added.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([encoded, added_ids]).take(
            np.argsort(concat_order, kind="stable")
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.LargeListArray:
        data, offsets = to_bytes_and_offsets(fragments)
        return self.merges.apply(
            self.symbol_ids[data.view(np.uint16)], np.diff(offsets) // 2
        )


def _encode_and_concat(
    encode_fn: Callable[[pa.Array], pa.LargeListArray],
    parts: pa.Array,
    offsets: np.ndarray,
) -> pa.LargeListArray:
    """Encode each distinct part once, then concatenate the ids of the parts between consecutive offsets."""
    dict_array = parts.dictionary_encode()
    encoded = encode_fn(dict_array.dictionary).take(dict_array.indices)
    return pa.LargeListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _build_symbol_adjacency(tokens: list[bytes], suffix: bytes) -> np.ndarray:
    """Build a matrix of the symbol pairs that are adjacent in any token. End-of-word symbols have no successor."""
    adjacency = np.zeros((2 * _WORD_END, 2 * _WORD_END), bool)
    for token in tokens:
        for left, right in zip(token, token[1:]):
            adjacency[left, right] = True
        if token.endswith(suffix) and len(word := token.removesuffix(suffix)) > 1:
            adjacency[word[-2], word[-1] + _WORD_END] = True
    return adjacency


def _check_tokenizer_supported(config: dict) -> None:
    model = config["model"]
    if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE is supported")
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "dropout, subword prefixes and skipped merges are not supported"
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder, or none, is supported")
    for token in config["added_tokens"]:
        normalized = token["normalized"] and config["normalizer"]
        needs_context = token["single_word"] or token["lstrip"] or token["rstrip"]
        if normalized or needs_context or re.search(r"\s", token["content"]):
            raise ValueError(
                "added tokens must be matched literally and hold no white space"
            )


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text. Null text yields an empty array.

    With ``round_trip``, the same pass also adds ``decoded``, the result of applying ``decode`` to those ids.
    """

    def tokenize(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return (
            to_struct_array(token_ids=ids, decoded=tokenizer.decode(ids))
            if round_trip
            else to_struct_array(token_ids=ids)
        )

    schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_computed_columns(
        docs, text_or_empty(text_column), tokenize, schema, _SLICE_BYTES
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id array. A null array yields an empty string."""
    ids = coalesce(col(ids_column), array())
    return with_computed_columns(
        df,
        ids,
        lambda batch: to_struct_array(decoded=tokenizer.decode(batch)),
        "decoded string",
    )
