import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickweir.llm import top_k
from clickweir.llm.queries import get_reference_sql, nearest_embeddings
from clickweir.llm.top_k import quantize, top_k_inner_product
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows


def create_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<bigint>")


def brute_force_top_k(queries, rows, k):
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return expected


def test_nearest_embeddings_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows(
            nearest_embeddings(spark, tables),
            connection.sql(get_reference_sql("nearest_embeddings")).fetchall(),
        )


@pytest.mark.parametrize("spread", [1, 40, 10**9])
def test_top_k_is_exact_across_shards_and_blocks_with_ties(spark, spread):
    points = (
        np.random.default_rng(spread).integers(-spread, spread + 1, (600, 4)).tolist()
    )
    rows = [
        *enumerate(points),
        *((i, points[0]) for i in range(600, 900)),
        *[(5, points[5])] * 20,
    ]
    actual_df = top_k_inner_product(
        create_vectors_df(spark, rows[:40]),
        create_vectors_df(spark, rows),
        7,
        shard_rows=80,
        block_rows=16,
        leaf_rows=4,
    )
    assert_rows(actual_df, brute_force_top_k(rows[:40], rows, 7))


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(0, [0.5, -0.01]), (1, [1.0]), (2, []), (-3, [0.0, 1.0, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [3e38]),
        (None, [1.0]),
    ]
    vectors_df = create_literal_df(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    ).withColumns(
        {
            "embedding": quantize("embedding", 64),
            "score": lit(1),
            "shard": lit(1),
            "id": lit(1),
        }
    )
    quantized = [(0, [32, -1]), (1, [64]), (2, []), (-3, [0, 64, 576])]
    assert_rows(
        top_k_inner_product(vectors_df.union(vectors_df), vectors_df, 20),
        brute_force_top_k(quantized, quantized, 20),
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k_inner_product(vectors_df, empty_df, 3).count()
        == top_k_inner_product(empty_df, vectors_df, 3).count()
        == 0
    )


def test_shared_kth_score_prunes_most_of_clustered_shard():
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (32, 16))
    points = np.floor(np.repeat(centroids, 64, axis=0) + rng.normal(0, 2, (2048, 16)))
    root = top_k._Ball.around(points, np.arange(len(points)), leaf_rows=16)
    kth_score = np.sort(points @ points[0])[-5:-4].astype(np.int64)
    leaves = top_k._iter_candidate_leaves(
        root, points[:1], top_k._TopKBuffer(kth_score, 5, len(points))
    )
    assert 5 <= sum(len(rows) for rows, _ in leaves) < len(points) / 4
