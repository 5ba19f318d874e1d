"""Tests that token files store the exact token IDs in the configured Parquet layout."""

import itertools
import os
import pathlib
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_corpus_texts,
)
from tests.support import get_physical_plan, rows_scanned, collect_tuples
from tillroll.llm import word_encoder
from tillroll.llm.corpus import load_word_tokenizer
from tillroll.llm.queries import token_file_round_trip
from tillroll.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)

EOS_TOKEN_ID = 2


def expected_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(load_word_tokenizer())
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, strained, tmp_path_factory):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 60)) for doc_id in rng.sample(range(2000), 2000)
    ] + make_edge_case_documents()
    output_dir = tmp_path_factory.mktemp("tokens")
    layout = TokenLayout(request.param, row_group_bytes=20_000, page_rows=8)
    docs_df = make_documents_df(strained, rows, "shard", "offset", "ids")
    write_token_files(
        docs_df, str(output_dir), load_word_tokenizer(), EOS_TOKEN_ID, layout
    )
    return output_dir, layout, expected_rows(rows)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = pathlib.Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return word_encoder.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def test_sample_round_trip_returns_expected_offsets_and_checksums(spark, sample):
    assert sorted(collect_tuples(token_file_round_trip(spark, sample))) == [
        (doc_id, start, n, zlib.crc32(struct.pack(f"<{n}I", *ids)))
        for doc_id, start, n, ids in expected_rows(read_corpus_texts(sample))
    ]


def test_edge_case_rows_round_trip_and_files_are_sorted_by_doc_id(spark, written):
    output_dir, _, expected = written
    assert (
        collect_tuples(read_token_files(spark, str(output_dir)).orderBy("start"))
        == expected
    )
    files = sorted(output_dir.glob("tokens/*.parquet"))
    stored_ids = [
        ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()
    ]
    assert len(files) > 1 and stored_ids == [row[3] for row in expected]


def test_files_have_configured_encoding_small_row_groups_and_page_indexes(written):
    output_dir, layout, _ = written
    metadata = pq.ParquetFile(min(output_dir.glob("tokens/*.parquet"))).metadata
    doc_id_column = metadata.row_group(0).column(0)
    ids_column = metadata.row_group(0).column(4)
    encodings = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}
    assert (
        encodings[layout.encoding] in ids_column.encodings
        and encodings["delta"] in doc_id_column.encodings
    )
    assert (
        metadata.num_row_groups > 1
        and doc_id_column.has_column_index
        and ids_column.has_offset_index
    )


def test_read_uses_page_skipping_and_column_pruning(spark, written):
    tokens_df = read_token_files(spark, str(written[0]))
    with rows_scanned(spark) as scanned:
        assert len(tokens_df.filter("doc_id = 1234").collect()) == 1
    assert 0 < scanned.total < 30
    assert "ids:array" not in get_physical_plan(tokens_df.select("start", "n_tokens"))


def test_token_range_can_span_documents_and_shards(spark, written):
    output_dir, _, expected = written
    all_tokens = [token for *_, ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (777, 150_000),
        (len(all_tokens) - 3, 10**9),
        (10**9, 10**10),
    ]:
        slices = collect_tuples(
            read_token_range(spark, str(output_dir), start, stop).select("start", "ids")
        )
        assert [token for _, ids in sorted(slices) for token in ids] == all_tokens[
            start:stop
        ]


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), load_word_tokenizer(), EOS_TOKEN_ID
    )
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:])).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == expected


def test_encoder_returns_same_ids_after_cache_overflow(encoders, monkeypatch):
    texts = pa.array([generate_text(random.Random(0), 500)])
    expected = encoders[0].encode(texts).to_arrow()
    monkeypatch.setattr(word_encoder, "_REMEMBERED_WORDS", 10)
    assert encoders[0].encode(texts).to_arrow() == expected
