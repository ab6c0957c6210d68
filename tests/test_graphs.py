"""Test iterative graph algorithms against a pure Python reference."""

import random
from itertools import pairwise

from clickweir.operators.graphs import connected_components, find_roots
from tests.comparing import assert_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(450, neighbor) for neighbor in range(300, 600)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        spark.createDataFrame(edges + [(7, None)], "a int, b int")
    )
    assert_rows(
        actual_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_find_roots_resolves_deep_chains_and_branches_and_excludes_cycles(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 700)]
    branches = [(node, 350) for node in range(1000, 1100)]
    cycles = [(2000, 2001), (2001, 2000), (2002, 2000)] + [
        (3000 + n, 3000 + (n + 1) % 25) for n in range(25)
    ]
    actual_df = find_roots(
        spark.createDataFrame(
            chain + branches + cycles + [(5000, None)], "node int, parent int"
        )
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 351) for node, _ in branches
    ]
    assert_rows(actual_df, expected + [(5000, 5000, 0)])
