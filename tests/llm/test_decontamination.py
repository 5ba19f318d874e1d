"""Test spaced-seed matching against a brute-force search of all alignments."""

import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_documents,
    read_corpus_texts,
    generate_words,
)
from tests.support import recorded_writes, collect_tuples
from tillroll.llm.decontamination import SpacedSeeds, find_contamination
from tillroll.llm.queries import benchmark_overlaps

# Minimum number of matching words by item length. Longer items use any 13-word window.
REQUIRED_MATCHES = {8: 7, 9: 8, 10: 8, 11: 9, 12: 10, 13: 10}


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def hashed(text: str | None) -> np.ndarray:
    return np.array(
        [hash(w) for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())]
    )


def best_match(text: str | None, items: list[str | None]) -> int:
    best_match, text_hashes = 0, hashed(text)
    for item_hashes in (hashes for hashes in map(hashed, items) if len(hashes) >= 8):
        text_positions, item_positions = np.nonzero(text_hashes[:, None] == item_hashes)
        offsets, counts = np.unique(text_positions - item_positions, return_counts=True)
        for offset in offsets[counts >= 7]:
            positions = item_positions[text_positions - item_positions == offset]
            max_matches = max(
                np.sum((positions >= start) & (positions < start + 13))
                for start in positions
            )
            best_match = max(
                best_match,
                (
                    max_matches
                    if max_matches >= REQUIRED_MATCHES[min(len(item_hashes), 13)]
                    else 0
                ),
            )
    return best_match


def test_sample_contamination_matches_brute_force(spark, sample):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    expected = {
        doc_id: best_match(text, items) for doc_id, text in read_corpus_texts(sample)
    }
    result_df = benchmark_overlaps(spark, sample).select("doc_id", "best_match")
    assert dict(collect_tuples(result_df)) == expected and any(expected.values())


def test_tolerates_any_three_substitutions_but_not_four(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [
        positions for k in (3, 4) for positions in itertools.combinations(range(13), k)
    ]
    texts = [
        ["x" if i in positions else word for i, word in enumerate(item)]
        for positions in substitutions
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    with recorded_writes() as writes:
        result_df = find_contamination(
            docs, make_benchmark_df(spark, [(5, " ".join(item))])
        )
    assert [row[1:] for row in sorted(collect_tuples(result_df))] == [
        (True, [5], 10) if len(positions) == 3 else (False, [], 0)
        for positions in substitutions
    ]
    assert not any(
        re.search("Python|Pandas|InArrow|NestedLoop", write.plan) for write in writes
    )


def test_handles_edge_cases_and_short_items_across_multiple_passes(strained):
    rng = random.Random(0)
    items = [
        generate_words(rng, length) for length in [5, 7, 8, 9, 10, 11, 12, 13, 20, 60]
    ]
    rows = make_edge_case_documents()
    for doc_id in range(300):
        item = rng.choice(items)
        passage = replace_random_words(rng, item, rng.randint(0, len(item) // 3))[
            rng.randint(0, 2) :
        ]
        text = (
            generate_words(rng, rng.choice([0, 20]))
            + passage
            + generate_words(rng, rng.choice([0, 20]))
        )
        rows.append((doc_id, rng.choice([" ", "\n", ", "]).join(text).upper()))
    item_texts = [*map(" ".join, items), None, ""]
    benchmark_rows = [
        *enumerate(item_texts[:-3]),
        (None, item_texts[-3]),
        (0, None),
        (1, ""),
        (99, item_texts[8]),
    ]

    docs = make_documents_df(
        strained, rows, "words", "seed", "position", "matches", "item_id"
    )
    actual = collect_tuples(
        find_contamination(
            docs, make_benchmark_df(strained, benchmark_rows), seeds_per_pass=120
        )
    )
    expected = [
        (doc_id, best_match(text, item_texts))
        for doc_id, text in rows
        if doc_id is not None
    ]
    assert sorted((row[0], row[3]) for row in actual) == sorted(expected)
    assert all(
        contaminated == (best_match > 0) for _, contaminated, _, best_match in actual
    )
    assert {item_id for row in actual for item_id in row[2]} == set(range(2, 9))


def test_empty_inputs_report_no_contamination(spark):
    text = " ".join("abcdefghijklmn")
    assert (
        collect_tuples(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, text)])
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(result_df) == [(1, False, [], 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("11111",))
