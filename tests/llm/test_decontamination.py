import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from clickweir.llm import joins
from clickweir.llm.decontamination import (
    BenchmarkIndex,
    detect_contamination,
    drop_contaminated,
)
from clickweir.llm.queries import benchmark_overlap, get_reference_sql
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def build_index(spark, items, **options):
    return BenchmarkIndex.build(
        create_literal_df(spark, items, "item_id bigint, text string"), **options
    )


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(doc_id, text, items):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        window_size = min(10, len(item))
        windows = (
            {
                tuple(item[i : i + window_size])
                for i in range(len(item) - window_size + 1)
            }
            if item
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                matched_item_ids.add(item_id)
    starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
    ends = sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        spans,
    )


def test_benchmark_overlap_matches_reference_sql_without_python_udfs(spark, tables):
    result_df = benchmark_overlap(spark, tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql("benchmark_overlap")).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows(result_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("gram_words", "broadcast_bytes"), [(5, joins.BROADCAST_BYTES), (1, 0)]
)
def test_detects_windows_of_all_lengths(
    spark, monkeypatch, gram_words, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    items = [
        (size, " ".join(rng.choices("abc" if size > 5 else "abcdefgh", k=size)))
        for size in range(1, 25)
    ]
    rows = []
    for doc_id in range(200):
        excerpts = [
            split_words(rng.choice(items)[1])[rng.randrange(3) : rng.randrange(30)]
            for _ in range(3)
        ]
        rows.append((doc_id, rng.choice([" ", " x "]).join(map(" ".join, excerpts))))
    result_df = detect_contamination(
        documents(spark, rows), build_index(spark, items, gram_words=gram_words)
    )
    assert_rows(result_df, [brute_force_contamination(*row, items) for row in rows])


def test_skewed_passage_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    instruction = "choose the one answer that fits the following question best"
    index = build_index(
        session, [(item_id, f"{instruction} q{item_id}") for item_id in range(600)]
    )
    assert index.windows.table.select(F.max(F.size("items"))).first()[0] < 20

    docs_df = documents(session, [(doc_id, instruction) for doc_id in range(300)])
    partition_counts_df = (
        index.occurrences(docs_df.toDF("key", "text"))
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    full_overlap = 10, 10, list(range(600)), [{"start": 0, "end": 10}]
    assert_rows(
        detect_contamination(docs_df, index),
        [(doc_id, *full_overlap) for doc_id in range(300)],
    )


def test_edge_case_rows_are_checked_independently_of_doc_id(spark):
    passage = generate_text(6, 30)
    items = [(1, passage), (1, passage), (None, "two words"), (2, None), (3, "?!")]
    items += [(4, "a " * 12), (5, "É İ"), (6, "é")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage.upper().replace(" ", ",\n")),
        (20, "clean"),
        (None, passage),
    ]
    rows += [(21, f"{generate_text(7, 20_000)} {passage}")] * 2 + [
        (22, " ".join(passage.split()[:9]))
    ]
    docs_df = documents(spark, rows).withColumns({"words": lit(0), "key": lit(0)})
    index = build_index(spark, items)
    expected = [brute_force_contamination(*row, items) for row in rows]
    assert_rows(detect_contamination(docs_df, index), expected)
    assert_rows(
        drop_contaminated(docs_df, index),
        [(*row, 0, 0) for row, overlap in zip(rows, expected) if not overlap[2]],
    )


def test_detects_windows_across_block_boundaries(spark):
    items = [(1, "a b c d e f g h i j"), (2, "a b c d e f g")]
    rows = [
        (
            offset,
            f"{generate_text(offset, offset)} {items[0][1]} {generate_text(0, offset % 3)}",
        )
        for offset in range(495, 530)
    ]
    assert_rows(
        detect_contamination(documents(spark, rows), build_index(spark, items)),
        [brute_force_contamination(*r, items) for r in rows],
    )


def test_handles_empty_tables(spark):
    assert_rows(
        detect_contamination(documents(spark, [(1, "a b")]), build_index(spark, [])),
        [(1, 2, 0, [], [])],
    )
    assert (
        detect_contamination(
            documents(spark, []), build_index(spark, [(1, "a")])
        ).count()
        == 0
    )
