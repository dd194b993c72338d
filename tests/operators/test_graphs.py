"""Test connected components and frequent pairs against brute-force results on worst-case inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.pairs import find_frequent_pairs
from tests.support.data import assert_same_rows
from tests.support.one_by_one import find_connected_components


def test_connected_components_on_chain_star_and_sparse_graphs(spark, tiny_slices):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(1000)] + [(-1, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(5000, 5300), rng.randrange(5300, 5600)) for _ in range(200)
    ]
    expected = [
        (node, min(component), len(component))
        for node, component in find_connected_components(edges).items()
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (9999, 9999)], "x long, y long"
    )
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_baskets_larger_than_tile_size(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [55, 40, 40, 20, 9, 5] + [1, 2, 3, 4] * 30
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "basket long, item long"), min_baskets, tile_items=4
    )
    assert_same_rows(
        pairs_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_huge_baskets_count_toward_support_without_pair_explosion(spark):
    huge_df = spark.range(300_000).selectExpr(
        "explode(array(1L, 2L)) AS basket", "id AS item"
    )
    small_df = spark.createDataFrame(
        [(3, 10), (3, 20), (4, 20), (4, -5)], "basket long, item long"
    )
    assert_same_rows(find_frequent_pairs(huge_df.union(small_df), 3), [(10, 20, 3)])
