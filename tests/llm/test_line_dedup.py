"""Test the prefix-filtered similarity join against a brute-force comparison of all line pairs."""

import random
import re
from fractions import Fraction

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
from tests.support import (
    simulate_shuffle_loss,
    get_physical_plan,
    recorded_writes,
    collect_tuples,
)
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.queries import deduplicated_lines

OUTPUT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def brute_force_dedup(rows: list[tuple], threshold: Fraction) -> dict[int, str]:
    seen_word_sets, texts = [], {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = set(line.split())
            if not any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        texts[doc_id] = "\n".join(retained_lines)
    return texts


def test_sample_matches_reference_sql_before_and_after_shuffle_loss(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    deduped_df = deduplicated_lines(spark, corpus_dir)
    expected = run_reference_sql("deduplicated_lines", corpus_dir)
    assert to_multiset(deduped_df) == expected
    simulate_shuffle_loss(spark)
    assert to_multiset(deduped_df) == expected


@pytest.mark.parametrize(
    ("threshold", "rarity_bits"), [(Fraction(4, 5), 12), (Fraction(1, 2), 1)]
)
def test_filters_miss_no_matches_even_with_poor_rarity_ordering(
    spark, threshold, rarity_bits
):
    rng = random.Random(0)
    lines = [
        generate_words(rng, rng.choice([1, 2, 4, 5, 9, 10, 30, 75, 90, 300]))
        for _ in range(80)
    ]
    for _ in range(520):
        line = rng.choice(lines)
        variant = replace_random_words(
            rng, line, rng.randint(0, len(line) // 6)
        ) + generate_words(rng, rng.randint(0, 2))
        lines.append(
            rng.sample(variant, max(1, len(variant) - rng.randint(0, len(line) // 4)))
        )
    rng.shuffle(lines)
    rows = [
        (rng.getrandbits(60), "\n".join(map(" ".join, lines[i::100])))
        for i in range(100)
    ]

    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows), threshold, rarity_bits
    )
    assert dict(
        collect_tuples(deduped_df.select("doc_id", "text"))
    ) == brute_force_dedup(rows, threshold)


def test_reordered_lines_of_any_length_match_without_interpreted_ranking(spark):
    sizes = [*range(1, 26), *range(62, 75)]
    lines = [[f"w{size}_{i}" for i in range(size)] for size in sizes]
    # Each variant is as short as the similarity threshold allows.
    variants = [line[len(line) // 5 :][::-1] for line in lines]
    rows = [
        (i, "\n".join(map(" ".join, text))) for i, text in enumerate([lines, variants])
    ]
    with recorded_writes() as writes:
        deduped_df = remove_repeated_lines(
            make_documents_df(spark, rows), rarity_bits=8
        )
    assert dict(collect_tuples(deduped_df.select("doc_id", "text"))) == {
        0: rows[0][1],
        1: "",
    }

    plans = "".join(write.plan for write in writes)
    assert not re.search(r"\baggregate\(|sort_array\(transform\(", plans)


def test_handles_edge_cases_and_preserves_extra_columns(strained):
    rows = [
        (1, "a b c d e\n\nE D\tC  B\r\na b c"),
        # The first line matches only a line that was itself removed.
        (2, "b c d e f\n \nz"),
        (3, "z"),
        *make_edge_case_documents(),
    ]
    conflicting_columns = ("kept", "lines", "row", "staying", "line_no", "n_removed")
    deduped_df = remove_repeated_lines(
        make_documents_df(strained, rows, *conflicting_columns), rarity_bits=10
    )

    actual = to_multiset(deduped_df.select(OUTPUT_COLUMNS))
    assert actual == run_reference_sql(
        "deduplicated_lines", documents=make_documents_table(rows)
    )
    assert {
        (1, "a b c d e\n\na b c", 4, 1),
        (2, " \nz", 3, 1),
        (3, "", 1, 1),
    } <= actual.keys()
    assert (10_000, None, 0, 0) in actual
    assert set(collect_tuples(deduped_df.select(*conflicting_columns[:-1]))) == {
        ("clash",) * 5
    }


def test_reuses_document_shuffle_for_verification_and_reconstruction(strained, sample):
    deduped_df = deduplicated_lines(strained, sample)
    deduped_df.collect()
    final_plan = get_physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            remove_repeated_lines(make_documents_df(spark, []), rarity_bits=4)
        )
        == []
    )


def test_deduplicates_many_variants_without_udfs_or_materializing_all_pairs(spark):
    boilerplate = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"{boilerplate} visitor{i}") for i in range(20_000)]
    with recorded_writes() as writes:
        deduped_df = remove_repeated_lines(
            make_documents_df(spark, rows), rarity_bits=12
        )
    assert collect_tuples(deduped_df.where("n_removed = 0").select("doc_id")) == [(0,)]
    assert max(write.n_rows for write in writes) < 8 * len(rows)

    plans = "".join(write.plan for write in writes) + get_physical_plan(deduped_df)
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plans)
    # Projecting the rarity lookup table as a column would copy it into every row.
    assert "AS rarity" not in plans
