"""Test the chosen-path similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    run_reference_sql,
    make_documents_table,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_words,
)
from tests.support import recorded_writes, collect_tuples
from tillroll.llm import shingles
from tillroll.llm.chosen_paths import N_MINHASHES, ChosenPaths
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.queries import near_duplicate_groups

STRICT_THRESHOLD = Fraction(85, 100)


def test_sample_groups_match_reference_sql(spark, sample):
    assert to_multiset(near_duplicate_groups(spark, sample)) == run_reference_sql(
        "near_duplicate_groups", sample
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(strained):
    words = [f"w{i}" for i in range(400)]
    # Sharing 17 of 20 shingles gives a similarity of exactly 0.85; 16 of 19 is just below it.
    rows = [(1, words[:24]), (2, words[:21]), (3, words[30:53]), (4, words[30:50])]
    # Build a chain in which each text is similar only to its neighbours.
    rows += [(40 - i, words[100 + 5 * i : 204 + 5 * i]) for i in range(12)]
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in rows
    ] + make_edge_case_documents()
    docs = make_documents_df(
        strained, rows, "node", "component", "kept", "group", "n_shingles"
    )

    actual = to_multiset(find_near_duplicates(docs, ChosenPaths(STRICT_THRESHOLD)))
    assert actual == run_reference_sql(
        "near_duplicate_groups", documents=make_documents_table(rows)
    )
    component_by_doc = {doc_id: component_id for doc_id, _, component_id, _ in actual}
    assert [component_by_doc[i] for i in (2, 4, 40, 10_001, 10_005)] == [
        1,
        4,
        29,
        10_001,
        10_004,
    ]


def test_null_text_stays_unmatched_when_its_id_has_a_match(spark):
    text = " ".join(f"w{i}" for i in range(50))
    groups_df = find_near_duplicates(
        make_documents_df(spark, [(1, text), (2, f"{text} more"), (2, None)])
    )
    assert sorted(collect_tuples(groups_df)) == [
        (1, 46, 1, True),
        (2, 0, 2, True),
        (2, 47, 1, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(find_near_duplicates(make_documents_df(spark, []))) == []


def test_splitting_oversized_nodes_and_tiling_dense_nodes_preserves_matches(spark):
    rng = random.Random(0)
    shared_prefix = generate_words(rng, 40)
    original = generate_words(rng, 200)
    texts = [shared_prefix + generate_words(rng, 60) for _ in range(150)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:40]]
    texts += [
        replace_random_words(rng, original, rng.choice([1, 1, 2, 3, 5, 8]))
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, text, 2) for text in texts[-30:]]
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))

    paths = ChosenPaths(STRICT_THRESHOLD, leaf_size=24, max_depth=3)
    expected = run_reference_sql(
        "near_duplicate_groups", documents=make_documents_table(rows)
    )
    assert (
        to_multiset(find_near_duplicates(make_documents_df(spark, rows), paths))
        == expected
    )


def test_groups_many_near_duplicates_without_materializing_all_pairs(spark):
    original = " ".join(generate_words(random.Random(1), 150))
    rows = [(i, f"{original} visitor {i}") for i in range(3000)]
    with recorded_writes() as writes:
        groups_df = find_near_duplicates(
            make_documents_df(spark, rows), ChosenPaths(leaf_size=256)
        )
    assert {row[2] for row in collect_tuples(groups_df)} == {0}
    assert max(write.n_rows for write in writes) < 3 * len(rows)


@pytest.mark.parametrize("depth", [1, 6])
def test_trees_needed_reaches_target_recall_in_simulation(depth):
    paths = ChosenPaths(recall=0.95)
    rng = np.random.default_rng(0)
    minhash_similarity = rng.binomial(N_MINHASHES, 0.8, 50_000) / N_MINHASHES

    def simulate_recall(n_trees: int) -> float:
        shared_nodes = np.full(len(minhash_similarity), n_trees)
        for _ in range(depth):
            branches = shared_nodes + rng.binomial(shared_nodes, paths.second_branch)
            shared_nodes = rng.binomial(branches, minhash_similarity)
        return np.mean(shared_nodes > 0)

    required_trees = paths.trees_needed(depth)
    assert simulate_recall(required_trees - 1) < 0.95 <= simulate_recall(required_trees)


def test_splitting_oversized_group_covers_every_pair():
    sizes = np.array([200_000] * 9 + [3_000_000])
    subgroups = [
        set(subgroup)
        for subgroup in shingles._split_oversized_group(np.arange(10), sizes)
    ]
    assert all(
        any({a, b} <= subgroup for subgroup in subgroups)
        for a in range(10)
        for b in range(a)
    )
    assert max(map(len, subgroups)) <= 5


def test_rejects_invalid_parameters():
    for invalid_kwargs in (
        {"threshold": Fraction(1, 3)},
        {"recall": 1},
        {"leaf_size": 1},
    ):
        with pytest.raises(ValueError):
            ChosenPaths(**invalid_kwargs)
