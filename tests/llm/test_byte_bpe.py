"""Test that chunked encoding matches whole-text encoding and decodes to the original bytes."""

import base64
import hashlib
import random
import struct
from collections import Counter

import pytest
import tiktoken

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_corpus_texts,
)
from tests.support import collect_tuples
from tillroll.llm import byte_bpe
from tillroll.llm.corpus import load_byte_vocabulary
from tillroll.llm.queries import byte_bpe_round_trip

# Fragments whose pre-tokenization depends on context. The last is a recent addition to Unicode.
FRAGMENTS = [" ", "  ", "\n", " \n", *"' 's 'll l re word 7 ! é 🎵 \u088f".split()]
GROUPED_DIGITS_PATTERN = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def make_reference_encoder(vocabulary: byte_bpe.Vocabulary):
    lines = map(bytes.split, vocabulary.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **options).encode_ordinary


def test_sample_checksums_match_reference_encoder(spark, sample):
    encode = make_reference_encoder(load_byte_vocabulary())
    expected = []
    for doc_id, text in read_corpus_texts(sample):
        ids = encode(text)
        payloads = [struct.pack(f"<{len(ids)}I", *ids), text.encode()]
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(p).hexdigest() for p in payloads])
        )
    assert sorted(collect_tuples(byte_bpe_round_trip(spark, sample))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("pattern", "chunk_chars", "overlap_chars"),
    [
        (byte_bpe.SPLIT_PATTERN, 32_768, 256),
        (byte_bpe.SPLIT_PATTERN, 41, 24),
        (byte_bpe.SPLIT_PATTERN, 13, 13),
        (GROUPED_DIGITS_PATTERN, 31, 16),
    ],
)
def test_chunk_boundaries_do_not_affect_edge_case_encoding(
    strained, pattern, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 150))) for _ in range(600)]
    texts += [
        f"some words {fragment * 500} and more"
        for fragment in ("a", " ", "1", "'s", "!")
    ]
    texts += [
        ("word " * 10_000)[: chunk_chars * k + extra]
        for k in (1, 2)
        for extra in (0, 1)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    vocabulary = byte_bpe.Vocabulary(load_byte_vocabulary().ranks, pattern)

    docs = make_documents_df(strained, rows, "ids", "count", "cut", "chunk_no")
    encoded_df = byte_bpe.encode(docs, vocabulary, chunk_chars, overlap_chars)
    actual = collect_tuples(
        encoded_df.withColumn("decoded", byte_bpe.decode("ids", vocabulary))
    )
    encode = make_reference_encoder(vocabulary)
    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encodes_pre_token_longer_than_one_million_characters(spark):
    vocabulary = load_byte_vocabulary()
    [(_, ids)] = collect_tuples(
        byte_bpe.encode(
            make_documents_df(spark, [(1, " " * 1_200_001 + "x")]), vocabulary
        )
    )
    encode = make_reference_encoder(vocabulary)
    assert ids == encode(" " * 400_000) * 3 + encode(" x")


def test_decode_concatenates_raw_bytes_and_returns_null_for_unknown_ids(spark):
    vocabulary = load_byte_vocabulary()
    emoji_ids = make_reference_encoder(vocabulary)("🎵")
    id_lists = [emoji_ids, emoji_ids[:1], [], None, [10**6], [-1], [None]]
    df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>").coalesce(1)
    full_bytes, prefix_bytes, *rest = [
        row[0] for row in collect_tuples(df.select(byte_bpe.decode("ids", vocabulary)))
    ]
    assert (
        full_bytes.decode() == "🎵"
        and full_bytes.startswith(prefix_bytes)
        and len(prefix_bytes) < 4
    )
    assert rest == [b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            byte_bpe.encode(make_documents_df(spark, []), load_byte_vocabulary())
        )
        == []
    )
