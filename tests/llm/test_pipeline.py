"""Test that each stage removes the bad data injected for it and preserves clean documents."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import count

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_table,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_tuples
from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.scratch import stage

BENCHMARK_QUESTION = " ".join(generate_text(random.Random(1), 24).split())


def write_corpus(corpus_dir, rows) -> str:
    pq.write_table(make_documents_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: generate_text(rng, 12 * rng.randint(8, 30)) for doc_id in range(150)
    }
    unique_text = generate_text(rng, 96)
    bad_texts = {
        200: generate_text(rng, 100).upper().replace(" ", "!! "),
        201: "Too short.",
        202: clean_texts[1],
        203: f"{clean_texts[2].splitlines()[0]} Also\n{unique_text}",
        # This near-duplicate has different line breaks, so line deduplication misses it.
        204: " ".join(clean_texts[3].split()[:-1]),
        205: f"{generate_text(rng, 60)} {BENCHMARK_QUESTION} {generate_text(rng, 60)}",
    }
    rows = [
        (i, text, "xx", "web", len(text))
        for i, text in (clean_texts | bad_texts).items()
    ]
    corpus_dir, docs = write_corpus(tmp_path, rows), make_documents_df(
        spark, [*rows, rows[0]]
    )

    remaining_ids_by_stage = [{202, 203, 204, 205}, {203, 204, 205}, {203, 205}, {203}]
    for (_, transform), remaining_ids in zip(
        corpus_pipeline.STAGES, remaining_ids_by_stage
    ):
        docs = stage(transform(spark, docs, corpus_dir))
        assert docs.columns == DOCUMENT_SCHEMA.names
        assert {
            row[0] for row in collect_tuples(docs)
        } == clean_texts.keys() | remaining_ids
    expected_texts = clean_texts | {203: unique_text}
    assert sorted(collect_tuples(docs)) == [
        (i, text, "xx", "web", len(text)) for i, text in expected_texts.items()
    ]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).select(
        "doc_id", "decoded_sha256"
    )
    expected_digests = {
        i: hashlib.sha256(text.encode()).hexdigest()
        for i, text in expected_texts.items()
    }
    assert dict(collect_tuples(encoded_df)) == expected_digests


def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, tmp_path):
    rows = make_edge_case_documents()
    corpus_dir = write_corpus(tmp_path, [])
    docs = make_documents_df(
        spark, rows, "kept", "n_removed", "contaminated", "ids", "_rank"
    )

    def count_rows_and_ids(named_stage):
        return (
            named_stage[1](spark, docs, corpus_dir)
            .agg(count("*"), count("doc_id"))
            .first()
        )

    counts = run_concurrently(spark, count_rows_and_ids, corpus_pipeline.STAGES)
    # Of 17 rows, one has a null id, two are duplicates, and two differ only in case and whitespace.
    assert counts == [(3, 3), (15, 15), (13, 13), (16, 16), (17, 16)]


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and encoded_df.isEmpty()
    )
