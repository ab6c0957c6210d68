import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from clickweir.llm.queries import read_table, simhash_groups
from clickweir.llm.simhash import (
    GridJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for u, v in edges:
        if components[u] is not components[v]:
            components[u] |= components[v]
            components.update(dict.fromkeys(components[v], components[u]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, candidate in doc_fingerprints
                    if candidate in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_simhash_groups_matches_brute_force_clusters(spark, tables, tmp_path):
    rows = collect_rows(read_table(spark, tables, "documents").select("doc_id", "text"))
    rows += [(-1 - doc_id, f"{text} edited") for doc_id, text in rows[:100]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = brute_force_clusters(rows)
    assert (
        len({component_id for _, _, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected})
        < len(expected)
    )
    result_df = simhash_groups(spark, str(tmp_path))
    assert_rows(
        result_df,
        [
            (i, f"{fingerprint:016x}", component_id)
            for i, fingerprint, component_id in expected
        ],
    )


def test_groups_edge_case_texts_and_ids(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (19, f"{long_text} more"),
    ]
    rows += [(None, long_text), (None, "alone"), (3, "x")]
    docs_df = documents(spark, rows).withColumns(
        {name: lit("extra") for name in ("fingerprint", "id", "component")}
    )
    assert_rows(
        find_near_duplicate_groups(docs_df),
        [
            (i, to_signed_int64(fingerprint), component_id)
            for i, fingerprint, component_id in brute_force_clusters(rows)
        ],
    )


@pytest.mark.parametrize(
    "join",
    [
        GridJoin(),
        GridJoin(block_size=8),
        GridJoin(5, segment_bits=8, shared_groups=1),
        GridJoin(0),
    ],
)
def test_grid_join_components_match_brute_force(spark, join):
    rng, fingerprints = random.Random(2), set()
    for base_fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))):
        for _ in range(rng.choice([2, 4, 40])):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            fingerprints.add(to_signed_int64(base_fingerprint ^ flip_mask))
    edges = collect_rows(
        join.links(create_literal_df(spark, zip(fingerprints), "fingerprint bigint"))
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, join.max_distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(3, 5000)
    unrelated_text = generate_text(4, 50)
    rows = [(7, text), (5, f"{text} tail"), (5, f"{text} tail"), (None, text)]
    rows += [(5, unrelated_text), (None, "x"), (9, None), (8, "")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumn("component_id", lit("extra"))
    )
    assert_rows(
        deduplicated_df,
        [
            (5, f"{text} tail", "extra"),
            (5, unrelated_text, "extra"),
            (None, "x", "extra"),
            (8, "", "extra"),
        ],
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
