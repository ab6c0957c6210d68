"""Exact maximum inner product search with ball trees (Ram and Gray, 2012).

The vectors are hash-partitioned into shards of bounded size. A task gets one shard and one block of queries,
builds the shard's ball tree and searches it by branch and bound. Shards are searched in waves of increasing
width, and each query passes its current kth score to the next wave as a threshold, so later shards prune
immediately and return only better matches. No wave sends a shard more queries than it has rows, so each wave
shuffles a fixed multiple of the table size regardless of the query count.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from clickweir.llm.arrays import find_run_starts
from clickweir.sources.cluster import get_task_count
from clickweir.sources.scratch import materialize

_WAVE_GROWTH_FACTOR = 8
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 9e18
# Relative margin added to bounds, well above the rounding error of double precision.
_ROUNDING_MARGIN = 1e-9
_TILE_KEY = ["shard", "block"]
_MATCH_SCHEMA = "query_id bigint, query_hash bigint, id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    shard_rows: int = 65_536,
    block_rows: int = 8192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` matches among integer vectors as ``query_id``, ``rank``, the id and ``score``.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all. Rows are
    dropped if the id, the vector or a component is null, or if the squared norm would overflow 64 bits.
    Shorter or empty vectors are zero-padded. Duplicate candidates are kept, duplicate queries are
    deduplicated, and different queries that share an id are ranked separately. Other columns are not
    returned. The three size parameters bound per-task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vector_counts = (
        _filter_valid_vectors(vectors, id_column, vector_column)
        .groupBy("id", "vector")
        .count()
    )
    # At most k duplicates of a row can appear in a top-k result.
    corpus = materialize(
        vector_counts.selectExpr(
            "id", f"explode(array_repeat(vector, int(least(count, {k})))) AS vector"
        )
    )
    unique_queries = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    unique_queries = materialize(
        unique_queries.selectExpr(
            "id AS query_id", "xxhash64(id, vector) AS query_hash", "vector"
        )
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism, ceil(corpus.count() / shard_rows)
    )
    sharded = corpus.withColumn(
        "shard", pmod(xxhash64("id", "vector"), lit(num_shards))
    )
    queries_per_shard = unique_queries.count() / num_shards

    query_key = ["query_id", "query_hash"]
    rank = row_number().over(
        Window.partitionBy(*query_key).orderBy(desc("score"), "id")
    )
    search = partial(_search_tile, k=k, skip_own_id=skip_own_id, leaf_rows=leaf_rows)
    query_state = unique_queries.withColumn("kth_score", lit(None).cast("bigint"))
    top_k = None
    for wave in _iter_wave_offsets(
        num_shards, max_width=ceil(shard_rows / max(1, queries_per_shard))
    ):
        num_blocks = max(1, ceil(queries_per_shard * len(wave) / block_rows))
        query_tiles = query_state.withColumn(
            "step", explode(sequence(lit(wave[0]), lit(wave[-1])))
        ).selectExpr(
            "*",
            f"(pmod(query_hash, {num_shards}) + step) % {num_shards} AS shard",
            f"pmod(hash(query_hash), {num_blocks}) AS block",
        )
        corpus_tiles = sharded.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        num_tasks = min(
            max(get_task_count(spark), num_shards), 2 * num_shards * num_blocks
        )
        query_tiles, corpus_tiles = (
            df.repartition(num_tasks, *_TILE_KEY).groupBy(_TILE_KEY)
            for df in (query_tiles, corpus_tiles)
        )
        matches = query_tiles.cogroup(corpus_tiles).applyInArrow(
            lambda block, shard: search(block, shard), _MATCH_SCHEMA
        )
        matches = matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        top_k = materialize(matches.withColumn("rank", rank).filter(col("rank") <= k))
        kth_scores = top_k.filter(col("rank") == k).select(
            *query_key, col("score").alias("kth_score")
        )
        query_state = unique_queries.join(kth_scores, query_key, "left")
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return typed.filter(f"id IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}")


def _iter_wave_offsets(num_shards: int, max_width: int) -> Iterator[range]:
    """Yield the shard offsets to search in each wave, relative to a query's first shard."""
    start, end = 0, 1
    while start < num_shards:
        yield range(start, end)
        start = end
        end = min(end * _WAVE_GROWTH_FACTOR, end + max_width, num_shards)


@dataclass(frozen=True)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "_Ball":
        """Build a ball tree over ``rows`` by recursive median splits along the axis between two distant pivots."""
        node_points = points[rows].astype(np.float64)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        splits = []
        if len(rows) > leaf_rows:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            splits = np.array_split(
                rows[np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")], 2
            )
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        return cls(
            rows,
            centre,
            radius,
            tuple(cls.around(points, split, leaf_rows) for split in splits),
        )


class _TopKBuffer:
    """Running top-k matches for each query in a block. Empty slots hold the query's score threshold."""

    def __init__(self, kth_scores: np.ndarray, k: int, no_row: int) -> None:
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)
        self.rows = np.full(self.scores.shape, no_row)

    def offer(
        self,
        query_indices: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
    ) -> None:
        """Merge a query-by-row score matrix into the buffer, breaking ties by ascending row index."""
        k = self.scores.shape[1]
        kth_score = self.scores[query_indices, -1:]
        kth_row = self.rows[query_indices, -1:]
        is_better = is_allowed & (
            (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        )
        query_pos, row_pos = np.nonzero(is_better)
        changed = query_indices[is_better.any(axis=1)]
        all_queries = np.concatenate([np.repeat(changed, k), query_indices[query_pos]])
        all_scores = np.concatenate([self.scores[changed].ravel(), scores[is_better]])
        all_rows = np.concatenate([self.rows[changed].ravel(), rows[row_pos]])
        order = np.lexsort((all_rows, ~all_scores, all_queries))
        top_indices = order[find_run_starts(all_queries[order])[:, None] + np.arange(k)]
        self.scores[changed], self.rows[changed] = (
            all_scores[top_indices],
            all_rows[top_indices],
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, leaf_rows: int
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    top_k = _TopKBuffer(
        block["kth_score"].fill_null(_NO_SCORE).to_numpy(), k, no_row=len(ids)
    )
    if len(block) and len(shard):
        queries, points = np.split(
            _to_padded_matrix([*block["vector"].chunks, *shard["vector"].chunks]),
            [len(block)],
        )
        root = _Ball.around(points, np.arange(len(points)), leaf_rows)
        for rows, active in _iter_candidate_leaves(root, queries, top_k):
            is_allowed = (query_ids[active, None] != ids[rows]) | (not skip_own_id)
            top_k.offer(
                active,
                rows,
                (queries[active] @ points[rows].T).astype(np.int64),
                is_allowed,
            )
    query_indices, slots = np.nonzero(top_k.rows < len(ids))
    matches = {
        "id": ids[top_k.rows[query_indices, slots]],
        "score": top_k.scores[query_indices, slots],
    }
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "query_hash": block["query_hash"].take(query_indices),
            **matches,
        }
    )


def _iter_candidate_leaves(
    root: _Ball, queries: np.ndarray, top_k: _TopKBuffer
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each leaf's rows in best-first order, with the queries whose kth score the leaf could still reach.

    The upper bound on the score of any point in a ball is ``query . centre + |query| * radius``.
    """
    norms = np.linalg.norm(queries, axis=1)
    tiebreaker = count()
    frontier = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            np.full(len(queries), np.inf),
        )
    ]
    while frontier:
        *_, ball, active, bounds = heapq.heappop(frontier)
        active = active[bounds >= top_k.scores[active, -1]]
        if not len(active):
            continue
        if not ball.children:
            yield ball.rows, active
        for child in ball.children:
            bounds = queries[active] @ child.centre + norms[active] * child.radius
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )


def _to_padded_matrix(chunks: list[pa.ListArray]) -> np.ndarray:
    """Stack vectors as zero-padded rows, using float64 for faster multiplication unless scores could lose precision."""
    vectors = pa.concat_arrays(chunks)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return (
        matrix.astype(np.float64)
        if np.einsum("ij,ij->i", matrix, matrix).max() < 2**53
        else matrix
    )
