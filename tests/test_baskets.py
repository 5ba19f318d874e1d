"""Tests for co-occurrence and graph operators against brute-force reference results."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.support import connect_duckdb, make_df, recorded_writes, collect_tuples
from tillroll import Store
from tillroll.analytics.baskets import artist_copurchase_rank, track_bundle_groups
from tillroll.operators.centrality import build_basket_graph, neighbor_counts, pagerank
from tillroll.operators.graphs import ancestors, connected_components
from tillroll.operators.pairs import PairThreshold, frequent_pairs, build_baskets


def make_baskets_df(session, baskets):
    rows = [(i, item) for i, basket in enumerate(baskets) for item in basket]
    lines_df = make_df(session, rows, "basket", "item")
    return build_baskets(lines_df, lines_df.select("item").distinct(), "item")


def make_skewed_baskets():
    """Generate small, medium and overlapping large baskets, with a hot item in a third of them."""
    rng = random.Random(0)
    items = [*range(-600, 600), *range(2**40, 2**40 + 300)]
    sizes = [rng.choice([2, 3, 5, 30, 40]) for _ in range(300)]
    baskets = [set(rng.sample(items[:400], size)) for size in sizes]
    baskets += [set(rng.sample(items, size)) for size in (600, 700, 700)]
    return [basket | {0} if i % 3 == 0 else basket for i, basket in enumerate(baskets)]


def count_expected_pairs(baskets):
    return Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )


def exact_pagerank(baskets):
    weights = count_expected_pairs(baskets)
    index = {
        item: i for i, item in enumerate({item for pair in weights for item in pair})
    }
    adjacency = np.zeros((len(index), len(index)))
    for (a, b), weight in weights.items():
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = weight
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15) / len(index))
    return {
        item: (np.count_nonzero(adjacency[i]), scores[i]) for item, i in index.items()
    }


@pytest.mark.parametrize(
    ("min_together", "min_jaccard"),
    [(2, Fraction(0)), (3, Fraction(0)), (2, Fraction(1, 5))],
)
def test_frequent_pairs_are_exact_with_overlapping_large_baskets(
    spark, min_together, min_jaccard
):
    baskets = make_skewed_baskets()
    support = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, support[a], support[b], n)
        for (a, b), n in count_expected_pairs(baskets).items()
        if n >= min_together and n >= min_jaccard * (support[a] + support[b] - n)
    ]
    pairs_df = frequent_pairs(
        make_baskets_df(spark, baskets), PairThreshold(min_together, min_jaccard)
    )
    actual = collect_tuples(
        pairs_df.select("item_a", "item_b", "n_a", "n_b", "n_together")
    )
    assert sorted(actual) == sorted(expected)


def test_neighbor_counts_are_exact_with_overlapping_large_baskets(spark):
    baskets = make_skewed_baskets()
    expected = Counter(item for pair in count_expected_pairs(baskets) for item in pair)
    assert (
        dict(
            collect_tuples(
                neighbor_counts(build_basket_graph(make_baskets_df(spark, baskets)))
            )
        )
        == expected
    )


def test_very_large_basket_is_not_exploded_into_pairs(spark):
    baskets = make_baskets_df(spark, [range(200_000), {1, 2, 3}, {1, 2, -1}])
    pairs_df = frequent_pairs(baskets, PairThreshold(3))
    assert collect_tuples(pairs_df.select("item_a", "item_b", "n_together")) == [
        (1, 2, 3)
    ]
    counts = dict(
        collect_tuples(
            neighbor_counts(build_basket_graph(baskets)).groupBy("n_neighbors").count()
        )
    )
    assert counts == {199_999: 199_998, 200_000: 2, 2: 1}


def test_large_overlapping_invoices_with_sparse_item_ids_scale_linearly(spark, empty):
    n, empty_store = 100_000, Store(spark, empty)
    ids_df = spark.range(n + 1).selectExpr("id AS number", "xxhash64(id) AS id")
    # The last item is on the second invoice only.
    invoice_id_expr = (
        f"explode(if(number < {n}, array(1L, 2L), array(2L))) AS invoice_id"
    )
    frames = {
        "artists": ids_df.selectExpr("id AS artist_id"),
        "albums": ids_df.selectExpr("id AS album_id", "id AS artist_id"),
        "tracks": ids_df.selectExpr("id AS track_id", "id AS album_id"),
        "invoice_lines": ids_df.selectExpr("id AS track_id", invoice_id_expr),
    }
    frames = {
        name: empty_store.table(name).unionByName(df, True)
        for name, df in frames.items()
    }
    with recorded_writes() as writes:
        bundles = collect_tuples(
            track_bundle_groups(spark, Store(spark, frames=frames))
        )
        ranks = collect_tuples(
            artist_copurchase_rank(spark, Store(spark, frames=frames))
        )
    assert Counter(row[1:] for row in bundles) == {(min(bundles)[0], n, n - 1): n}
    assert Counter(row[1] for row in ranks) == {n: n + 1}
    assert max(write.n_rows for write in writes) <= 2 * n + 1


@pytest.mark.parametrize(
    "baskets",
    [[{1, 2}], [*({i, i + 1} for i in range(8)), *({-1, -i} for i in range(2, 40))]],
    ids=["already solved", "chain and star"],
)
def test_pagerank_is_within_tolerance_on_bipartite_graphs(spark, baskets):
    expected = {item: score for item, (_, score) in exact_pagerank(baskets).items()}
    scores = dict(
        collect_tuples(pagerank(build_basket_graph(make_baskets_df(spark, baskets))))
    )
    assert scores == pytest.approx(expected, rel=1e-3)


def test_artist_ranks_match_exact_solution(setting):
    session, store_path = setting
    baskets = connect_duckdb(store_path).sql("""
        select list(distinct artist_id) from invoice_lines
        join tracks using (track_id) join albums using (album_id) join artists using (artist_id)
        where invoice_id is not null group by invoice_id
    """)
    expected = exact_pagerank([basket for (basket,) in baskets.fetchall()])
    ranks = collect_tuples(artist_copurchase_rank(session, store_path))
    assert sorted(ranks) == [
        (artist_id, n_neighbors, pytest.approx(score, rel=1e-3))
        for artist_id, (n_neighbors, score) in sorted(expected.items())
    ]
    assert sum(score for *_, score in ranks) == pytest.approx(
        1 if expected else 0, abs=1e-9
    )


def test_connected_components_handle_long_shuffled_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(-100, 200), 300)
    star = [(2**40, 2**40 - i) for i in range(1, 200)]
    edges_df = make_df(
        spark, [*itertools.pairwise(chain), *star, (900, 901), (901, 900)], "a", "b"
    )
    expected = dict.fromkeys(chain, -100) | {900: 900, 901: 900}
    expected |= dict.fromkeys(range(2**40 - 199, 2**40 + 1), 2**40 - 199)
    assert sorted(collect_tuples(connected_components(edges_df, "a", "b"))) == sorted(
        expected.items()
    )


def test_ancestors_handle_deep_hierarchies_and_cycles(spark):
    parents = {0: None} | {i: i - 1 for i in range(1, 20)}
    parents |= {30: 30, 40: 41, 41: 42, 42: 40, 43: 42}
    expected = set()
    for node in parents:
        chain = [node]
        while (parent := parents[chain[-1]]) is not None and parent not in chain:
            chain.append(parent)
        expected |= {
            (node, ancestor, distance) for distance, ancestor in enumerate(chain)
        }
    ancestors_df = ancestors(make_df(spark, parents.items(), "node", "parent"))
    assert sorted(collect_tuples(ancestors_df)) == sorted(expected)
