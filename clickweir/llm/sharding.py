"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. Keys are assigned in ring order to the next node clockwise,
skipping nodes whose shard is full. An assignment therefore depends only on the key's rank within its arc and
the number of keys on each arc, so only one count per virtual node is collected to the driver. Rows are
processed entirely with built-in Spark expressions.
"""

import json
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    col,
    count,
    element_at,
    explode,
    expr,
    from_json,
    get,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from clickweir.sources.cluster import get_task_count
from clickweir.sources.scratch import materialize

_COPIES_PER_STRETCH = 2**16
_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": _MICROSECOND_FORMAT,
    "timestampNTZFormat": _MICROSECOND_FORMAT,
    "timeZone": "UTC",
}


def with_shards(
    df: DataFrame,
    shards: int,
    key_column: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous, zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard can hold up to ``1 + slack``
    times the average, and fewer rows are reassigned when shards or rows are added. Null keys are hashed like
    any other, rows that share a key can overflow to other shards, and duplicate rows each get a slot. The
    result does not depend on the order or partitioning of the input.
    """
    if min(shards, virtual_nodes) < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and slack must not be negative"
        )
    spark = df.sparkSession
    node_positions, node_shards = _build_hash_ring(spark, shards, virtual_nodes)
    # Rank rows within an arc by content hash, so that hash ranges can split even a single hot key.
    rows_with_arc = materialize(
        _count_distinct_rows(df, key_column).select(
            _find_arc(col("position"), node_positions).alias("arc"),
            xxhash64(to_json("row", _TIMESTAMP_OPTIONS)).alias("turn"),
            "row",
            "copies",
        )
    )
    arc_counts = dict(rows_with_arc.groupBy("arc").sum("copies").collect())
    routes = _plan_routes(
        arc_counts,
        node_shards,
        _compute_capacities(sum(arc_counts.values()), shards, slack),
    )
    arc_routes = _json_literal(
        routes, "array<array<struct<rank: bigint, shard: int, slot: bigint>>>"
    )[col("arc")]
    route = element_at(
        F.filter(arc_routes, lambda candidate: candidate["rank"] <= col("rank")), -1
    )
    routed = _explode_copies(_with_first_rank(rows_with_arc)).withColumn("route", route)
    output_row = col("row").withField("shard", col("route.shard"))
    output_row = output_row.withField("slot", expr("route.slot + rank - route.rank"))
    return routed.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``with_shards`` output to a new Parquet dataset, partitioned as ``shard=S/part=P`` and sorted by slot."""
    parts = sharded.withColumn("part", expr(f"slot DIV {rows_per_file}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _count_distinct_rows(df: DataFrame, key_column: str) -> DataFrame:
    """Return each distinct ``row`` with its ring ``position`` and count (``copies``). Variants are compared as JSON."""
    original_names = {f"column{i}": name for i, name in enumerate(df.columns)}
    aliased = df.select(xxhash64(key_column), "*").toDF("position", *original_names)
    variant_columns = [
        field.name for field in aliased.schema if '"variant"' in field.dataType.json()
    ]
    keys = [
        to_json(struct(name), _TIMESTAMP_OPTIONS) if name in variant_columns else name
        for name in aliased.columns
    ]
    counted = aliased.groupBy(keys).agg(
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in variant_columns),
    )
    row = struct(*(col(column).alias(name) for column, name in original_names.items()))
    return counted.select("position", row.alias("row"), "copies")


def _build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted ring positions of all virtual nodes and the shard that owns each one."""
    nodes = spark.range(shards * virtual_nodes).selectExpr(
        f"xxhash64(id DIV {virtual_nodes}, id % {virtual_nodes})",
        f"id DIV {virtual_nodes}",
    )
    node_positions, node_shards = zip(*sorted(nodes.collect()))
    return list(node_positions), list(node_shards)


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _find_arc(position: Column, node_positions: list[int]) -> Column:
    """Binary search the ring for the index of the first node at or after ``position``."""
    ring = _json_literal(node_positions, "array<bigint>")

    def bisect(low: Column, stride: Column) -> Column:
        return when(get(ring, low + stride - 1) < position, low + stride).otherwise(low)

    strides = lit(
        [2**power for power in reversed(range(len(node_positions).bit_length()))]
    )
    return aggregate(strides, lit(0), bisect) % len(node_positions)


def _compute_capacities(total: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * total / shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _plan_routes(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> list[list[dict]]:
    """Build each arc's routing table: the starting rank, target shard and starting slot of each range of rows."""
    loads = [0] * len(capacities)
    routes = [[] for _ in node_shards]
    for arc, row_count in sorted(arc_counts.items()):
        node, rank = arc, 0
        while rank < row_count:
            shard = node_shards[node % len(node_shards)]
            if num_assigned := min(row_count - rank, capacities[shard] - loads[shard]):
                routes[arc].append({"rank": rank, "shard": shard, "slot": loads[shard]})
                loads[shard] += num_assigned
            node, rank = node + 1, rank + num_assigned
    return routes


def _with_first_rank(df: DataFrame) -> DataFrame:
    """Add ``first_rank``, the zero-based rank of each row's first copy within its arc."""
    range_bits = get_task_count(df.sparkSession).bit_length()
    bucketed = df.withColumn("range", shiftright("turn", 64 - range_bits))
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy("arc").orderBy("range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("arc", "range").orderBy("turn").rowsBetween(*preceding_frame)
    )
    sizes = bucketed.groupBy("arc", "range").agg(F.sum("copies").alias("size"))
    offsets = sizes.select(
        "arc", "range", zeroifnull(F.sum("size").over(preceding_ranges)).alias("offset")
    )
    first_rank = col("offset") + zeroifnull(F.sum("copies").over(preceding_rows))
    return bucketed.join(offsets, ["arc", "range"]).select(
        "arc", "row", "copies", first_rank.alias("first_rank")
    )


def _explode_copies(ranked: DataFrame) -> DataFrame:
    """Explode to one row per copy with its ``rank``. Heavily duplicated rows are chunked and repartitioned first."""
    spans = ranked.selectExpr(
        "arc", "row", "first_rank", "first_rank + copies - 1 AS last_rank"
    )
    fits_in_chunk = expr(f"last_rank - first_rank < {_COPIES_PER_STRETCH}")
    chunk_starts = explode(
        sequence("first_rank", "last_rank", lit(_COPIES_PER_STRETCH))
    )
    chunks = (
        spans.filter(~fits_in_chunk)
        .withColumn("first_rank", chunk_starts)
        .withColumn(
            "last_rank", least("last_rank", col("first_rank") + _COPIES_PER_STRETCH - 1)
        )
        .repartition(get_task_count(ranked.sparkSession), "arc", "first_rank")
    )
    all_chunks = spans.filter(fits_in_chunk).unionByName(chunks)
    return all_chunks.select(
        "arc", "row", explode(sequence("first_rank", "last_rank")).alias("rank")
    )
