import re
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickweir.llm import sharding
from clickweir.llm.queries import balanced_shards, read_table
from clickweir.llm.sharding import with_shards, write_shards
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = sorted(collect_rows(sharded_df.select("shard", "slot")))
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_balanced_shards_assigns_every_document_without_python_udfs(spark, tables):
    result_df = balanced_shards(spark, tables)
    texts = [
        (i, (text or "").encode())
        for i, text, *_ in collect_rows(read_table(spark, tables, "documents"))
    ]
    assert_rows(
        result_df.drop("shard", "slot"),
        [(i, len(text) + 1, zlib.crc32(text), "rows", None) for i, text in texts],
    )
    assert_balanced_and_contiguous(result_df, 8)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("slack", "capacities"), [(0, [251, 251, 250, 250]), (0.1, [276] * 4)]
)
def test_matches_sequential_bounded_load_consistent_hashing(spark, slack, capacities):
    keys_df = spark.range(1002).toDF("doc_id")
    ring_positions, node_shards = sharding._build_hash_ring(spark, 4, 3)
    hashed_keys = collect_rows(
        keys_df.selectExpr(
            "xxhash64(doc_id)", "xxhash64(to_json(struct(doc_id)))", "doc_id"
        )
    )
    shard_sizes, expected = [0] * 4, []
    for node, _, doc_id in sorted(
        (bisect_left(ring_positions, key_hash) % 12, row_hash, i)
        for key_hash, row_hash, i in hashed_keys
    ):
        while shard_sizes[node_shards[node]] == capacities[node_shards[node]]:
            node = (node + 1) % 12
        expected.append((doc_id, node_shards[node], shard_sizes[node_shards[node]]))
        shard_sizes[node_shards[node]] += 1
    assert_rows(
        with_shards(keys_df.repartition(5), 4, virtual_nodes=3, slack=slack), expected
    )


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        set(collect_rows(with_shards(keys_df, num_shards).drop("slot")))
        for num_shards in (8, 9)
    )
    assert len(before - after) < 20_000 * 1.6 / 9


def test_handles_hot_keys_duplicate_rows_and_column_name_collisions(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_COPIES_PER_STRETCH", 16)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "same")] * 100,
        *((None, str(i)) for i in range(50)),
        (None, None),
    ]
    extra_columns = {name: lit("extra") for name in ("row", "rank", "a.b", "shard")}
    sharded_df = with_shards(documents(spark, rows).withColumns(extra_columns), 8)
    assert_rows(
        sharded_df.drop("shard", "slot"),
        [(*row, "extra", "extra", "extra") for row in rows],
    )
    assert_balanced_and_contiguous(sharded_df, 8)


def test_handles_rows_differing_only_in_variant_columns(spark):
    input_df = spark.range(9).selectExpr(
        "1 AS doc_id",
        "parse_json(string(id % 3)) AS meta",
        "map(1, array(meta)) AS more",
    )
    sharded_df = with_shards(input_df, 2)
    assert_rows(
        sharded_df.selectExpr("int(meta)", "int(more[1][0])"),
        [(n % 3, n % 3) for n in range(9)],
    )
    assert_balanced_and_contiguous(sharded_df, 2)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(
        with_shards(documents(spark, [(1, "a"), (2, "a")]), 8), 8
    )
    assert with_shards(documents(spark, []), 8).collect() == []


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    write_shards(
        with_shards(spark.range(100).toDF("doc_id"), 2),
        f"{tmp_path}/shards",
        rows_per_file=20,
    )
    assert [
        row.slot
        for row in spark.read.parquet(f"{tmp_path}/shards/shard=1/part=1").collect()
    ] == [*range(20, 40)]
