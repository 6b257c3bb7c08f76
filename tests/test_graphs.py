import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from comptoir.operators import pagerank
from comptoir.operators.components import with_components
from comptoir.operators.itemsets import frequent_sets
from comptoir.operators.pairs import pair_counts
from comptoir.plans.products import product_centrality
from comptoir.sources.tables import from_rows, read_table
from tests.compare import rows_of, settings

BASKET_SCHEMA = "basket_id bigint, items array<bigint>"


def count_pairs(baskets):
    return Counter(pair for items in baskets for pair in combinations(sorted(items), 2))


@pytest.mark.parametrize("min_together", [1, 2, 3])
def test_pair_counts_are_exact_for_large_baskets(spark, min_together):
    rng = random.Random(min_together)
    sizes = [rng.choice([1, 2, 4, 5, 8, 9, 23]) for _ in range(25)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    baskets += [baskets[sizes.index(max(sizes))]] * 2
    result_df = pair_counts(
        from_rows(spark, enumerate(baskets), BASKET_SCHEMA), min_together, width=4
    )
    expected = [
        (*pair, n) for pair, n in count_pairs(baskets).items() if n >= min_together
    ]
    assert rows_of(result_df) == sorted(expected)


def test_pair_counts_avoids_pair_explosion_for_large_baskets(spark):
    items = list(range(60_000))
    baskets_df = from_rows(
        spark, enumerate([items, items, [3, 70_000], [5, 59_999]]), BASKET_SCHEMA
    )
    assert rows_of(pair_counts(baskets_df, min_together=3)) == [(5, 59_999, 3)]


def test_frequent_itemsets_of_every_size_match_brute_force_counts(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(-3, 9), rng.randint(1, 5))) for _ in range(60)]
    baskets += [
        [0, 1, 2, 3, 4, 2**40, rare_item] for rare_item in range(2**41, 2**41 + 4)
    ]
    support = Counter(
        s for items in baskets for n in range(2, 8) for s in combinations(items, n)
    )
    result_df = frequent_sets(
        from_rows(spark, enumerate(baskets), BASKET_SCHEMA), min_baskets=4
    )
    assert rows_of(result_df) == sorted(
        (list(s), n) for s, n in support.items() if n >= 4
    )


def test_frequent_sets_avoids_pair_explosion_for_large_basket_of_frequent_items(spark):
    items = list(range(50_000))
    baskets = [items, *([item] for item in items * 2), [1, 2, 3], [1, 2, 3]]
    result_df = frequent_sets(
        from_rows(spark, enumerate(baskets), BASKET_SCHEMA), min_baskets=3
    )
    assert rows_of(result_df) == [([1, 2], 3), ([1, 2, 3], 3), ([1, 3], 3), ([2, 3], 3)]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(1_000, 2_000), 300)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(-20, 60)),
        (50, 7),
        (70, 70),
    ]
    nodes = [*chain, *range(-20, 60), 70, 80]
    result_df = with_components(
        from_rows(spark, [(node,) for node in nodes], "id bigint"),
        "id",
        from_rows(spark, edges, "a bigint, b bigint"),
    )
    assert rows_of(result_df) == sorted(
        [
            *((node, min(chain), 300) for node in chain),
            *((node, -20, 80) for node in range(-20, 60)),
            (70, 70, 1),
            (80, 80, 1),
        ]
    )


def assert_solves_pagerank(result_df, weights):
    nodes = sorted({node for pair in weights for node in pair})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = weight
    weighted_degree = adjacency.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / weighted_degree
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    rows = rows_of(result_df)
    assert [row[:3] for row in rows] == list(
        zip(nodes, (adjacency > 0).sum(axis=0), weighted_degree)
    )
    assert [row[3] for row in rows] == pytest.approx(expected_ranks, rel=1e-7)
    assert sum(row[3] for row in rows) == pytest.approx(1, abs=1e-10)


def test_pagerank_with_chunked_adjacency_list_and_bipartite_component(
    spark, monkeypatch
):
    monkeypatch.setattr(pagerank, "NEIGHBOURS_PER_ROW", 4)
    weights = {(0, leaf): leaf for leaf in range(1, 30)} | {
        (40, 41): 1000,
        (41, 42): 1,
        (1, 2): 3,
    }
    edges_df = from_rows(
        spark, [(*e, w) for e, w in weights.items()], "a long, b long, weight long"
    )
    assert_solves_pagerank(pagerank.pagerank(edges_df), weights)


def test_pagerank_limits_partition_count_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    original_cached = pagerank.cached
    partition_counts = []

    def record_partitions_and_cache(adjacency_df):
        partition_counts.append(adjacency_df.rdd.getNumPartitions())
        return original_cached(adjacency_df)

    monkeypatch.setattr(pagerank, "cached", record_partitions_and_cache)
    parallelism = spark.sparkContext.defaultParallelism
    weights = {(1, 2): 3, (2, 3): 1}
    edges_df = from_rows(
        spark, [(*e, w) for e, w in weights.items()], "a long, b long, weight long"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(3 * parallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_solves_pagerank(pagerank.pagerank(edges_df), weights)
    assert partition_counts == [parallelism]


def test_product_centrality_matches_exact_pagerank(spark, rough_dir):
    baskets = (
        {line.produit_id for line in sale.details or [] if line} - {None}
        for sale in read_table(spark, rough_dir, "vente").collect()
    )
    assert_solves_pagerank(product_centrality(spark, rough_dir), count_pairs(baskets))


def test_product_centrality_is_empty_without_sales(spark, empty_dir):
    assert product_centrality(spark, empty_dir).collect() == []
