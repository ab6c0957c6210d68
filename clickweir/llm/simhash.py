"""Near-duplicate detection using SimHash (Charikar, 2002) and a similarity join on a segment-popcount embedding.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of a point. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. A grid-based range join finds candidate pairs, which are verified exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    struct,
    xxhash64,
)

from clickweir.llm.arrays import (
    lengths_to_offsets,
    iter_slices,
    text_or_empty,
    temp_column_name,
    with_computed_columns,
)
from clickweir.llm.joins import broadcast_if_small
from clickweir.operators.graphs import connected_components
from clickweir.operators.hot_keys import Total, with_group_totals, salted_join
from clickweir.sources.cluster import get_task_count
from clickweir.sources.scratch import materialize

_BITS = 64
_SEED = 42


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank texts get fingerprint zero.
    """

    def compute_batch(texts: pa.Array) -> list[tuple[int]]:
        return [
            (_compute_fingerprint(text, shingle_words),) for text in texts.to_pylist()
        ]

    return with_computed_columns(
        docs,
        text_or_empty(text_column).cast("binary"),
        compute_batch,
        "fingerprint bigint",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@dataclass(frozen=True)
class GridJoin:
    """An exact self-join of fingerprints within Hamming distance ``max_distance``.

    The embedding axes are split into ``max_distance + shared_groups`` groups. Matching points differ on at
    most ``max_distance`` axes, so they share a unit cell in at least one grid spanned by ``shared_groups``
    groups. More shared groups or shorter segments give sparser cells: by default there are 20 grids, and
    two unrelated texts collide in a given grid with probability 1.5e-7. Cells with more than ``block_size``
    points are split into blocks, and each pair of blocks forms a tile that can be processed independently.
    Only ``max_distance`` affects the result.
    """

    max_distance: int = 3
    segment_bits: int = 2
    shared_groups: int = 3
    block_size: int = 2048

    def __post_init__(self) -> None:
        if (
            _BITS % self.segment_bits
            or self.max_distance + self.shared_groups > _BITS // self.segment_bits
        ):
            raise ValueError(
                "segments must divide 64 bits and be at least as many as the groups of axes"
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges between distinct fingerprints that give the same connected components as all matching pairs.

        Each task emits a spanning forest of the pairs it verifies, so it never emits more edges than points.
        """

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    self._spanning_forest, iter_slices(batch["members"], 2**16)
                )

        return self._tiles(self._cells(fingerprints)).mapInArrow(
            find_edges, "one bigint, other bigint"
        )

    def _cells(self, fingerprints: DataFrame) -> DataFrame:
        mask = 2**self.segment_bits - 1
        shifts = range(0, _BITS, self.segment_bits)
        axes = {
            f"axis{shift}": f"bit_count(shiftrightunsigned(fingerprint, {shift}) & {mask})"
            for shift in shifts
        }
        groups = np.array_split(list(axes), self.max_distance + self.shared_groups)
        cells = ", ".join(
            f"xxhash64({grid_id}, {', '.join(np.concatenate(grid_groups))})"
            for grid_id, grid_groups in enumerate(
                combinations(groups, self.shared_groups)
            )
        )
        points = fingerprints.select("fingerprint").distinct()
        points = points.selectExpr(
            "fingerprint", *(f"{popcount} AS {axis}" for axis, popcount in axes.items())
        )
        return points.selectExpr("fingerprint", f"explode(array({cells})) AS cell")

    def _tiles(self, cells: DataFrame) -> DataFrame:
        block_counts = cells.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {self.block_size})) AS blocks")
        )
        blocked = cells.join(
            broadcast_if_small(block_counts.filter("blocks > 1")), "cell", "left"
        ).selectExpr(
            "cell",
            "fingerprint",
            "coalesce(pmod(hash(fingerprint), blocks), 0) AS block",
            "explode_outer(sequence(0, blocks - 1)) AS partner",
        )
        tiled = blocked.filter("block IS DISTINCT FROM partner").selectExpr(
            "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
            "fingerprint",
        )
        tiles = tiled.repartition(get_task_count(cells.sparkSession), "tile").groupBy(
            "tile"
        )
        return (
            tiles.agg(collect_list("fingerprint").alias("members"))
            .filter("size(members) > 1")
            .drop("tile")
        )

    def _spanning_forest(self, tiles: pa.ListArray) -> pa.RecordBatch:
        """Build a spanning forest of matches by comparing members at increasing offsets, largest tiles first."""
        tiles = tiles.take(np.argsort(-tiles.value_lengths().to_numpy()))
        members = tiles.flatten().to_numpy().view(np.uint64)
        sizes = tiles.value_lengths().to_numpy()
        points = self._unary_points(members)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        gaps = np.arange(1, sizes[0])
        for gap, end in zip(
            gaps, lengths_to_offsets(sizes)[np.searchsorted(-sizes, -gaps)]
        ):
            matches = np.flatnonzero(
                np.bitwise_count(points[: end - gap] ^ points[gap:end])
                <= self.max_distance
            )
            matches = matches[
                np.bitwise_count(members[matches] ^ members[matches + gap])
                <= self.max_distance
            ]
            roots = _union_pairs(
                roots, node_indices[matches], node_indices[matches + gap]
            )
        is_non_root = roots != np.arange(len(nodes))
        nodes = nodes.view(np.int64)
        return pa.record_batch(
            {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )

    def _unary_points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode each segment's popcount in unary, so Hamming distance between encodings equals Manhattan distance."""
        points = np.zeros_like(fingerprints)
        one = np.uint64(1)
        for shift in range(0, _BITS, self.segment_bits):
            counts = np.bitwise_count(
                (fingerprints >> shift) & (2**self.segment_bits - 1)
            )
            points |= ((one << counts) - one) << shift
        return points


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given node pairs using union-find and return the root of every node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    join: GridJoin = GridJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null and blank texts all have fingerprint zero and so share a group. Duplicate rows are preserved. Rows with
    null ids are grouped normally, and ``component_id`` is null only if every id in the group is null. Other
    columns are dropped.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    components = connected_components(join.links(fingerprints)).withColumnRenamed(
        "node", "fingerprint"
    )
    grouped = salted_join(fingerprints, components, "fingerprint", salt_by="id")
    grouped = grouped.withColumn("component", coalesce("component", "fingerprint"))
    labelled = with_group_totals(
        grouped, ["component"], ["id"], component_id=Total.min("id")
    )
    return labelled.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    join: GridJoin = GridJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each group to exactly one full row with the minimum id, even if ids are null or duplicated."""
    key_column = temp_column_name()
    sort_key = struct(
        isnull(id_column), col(id_column).alias("id"), xxhash64(text_column)
    )
    keyed = docs.withColumn(key_column, sort_key)
    groups = find_near_duplicate_groups(
        keyed, shingle_words, join, key_column, text_column
    )
    canonical_keys = (
        groups.filter(col(key_column) == col("component_id"))
        .select(key_column)
        .distinct()
    )
    return (
        keyed.dropDuplicates([key_column])
        .join(canonical_keys, key_column, "left_semi")
        .drop(key_column)
    )
