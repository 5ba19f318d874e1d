"""Byte-level BPE tokenization that distributes long documents across tasks.

Long texts are split into overlapping chunks, which are pre-tokenized in parallel. A chunk starts at
an arbitrary offset, so its first boundaries may be wrong. However, the split pattern has no
lookbehind: once adjacent chunks share a boundary, the later chunk is as correct from there on as
the earlier one. The text is re-split at these boundaries and each segment is encoded independently.
Merges never cross pre-token boundaries, so the concatenated ids equal those of the whole text.
"""

import base64
import functools
import os
import pathlib
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    flatten,
    ifnull,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.runtime import Columns, map_slices, prepare_workers, split_batches
from tillroll.operators.joins import repartition_for_fanout

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ROW_KEY = ["doc_id", "text_hash"]
_CHUNK_SCHEMA = "doc_id bigint, text_hash bigint, chunk_no int, text string"
# Within this distance of a chunk's edge, a pre-token such as a contraction may be truncated.
_EDGE_CHARS = 4


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks (a base64 token and its rank per line) and the pre-tokenization pattern."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` file. Executors receive its contents and need no local copy."""
        return cls(pathlib.Path(path).read_bytes(), pattern)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id`` and the token ``ids`` of its text, without special tokens.

    Texts that fit in one chunk are encoded without a shuffle. If adjacent chunks share no boundary,
    e.g. inside a very long word, the rest of the text is encoded as one segment. Null text yields
    an empty array. Every row is encoded, even if its id is null or duplicated.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = docs.select(
        col("doc_id").cast("bigint"), ifnull("text", lit("")).alias("text")
    )
    is_long = length("text") > chunk_chars
    long_texts = texts.filter(is_long).withColumn("text_hash", xxhash64("text"))

    chunks = map_slices(
        long_texts,
        functools.partial(_split_into_chunks, chunk_chars, overlap_chars),
        _CHUNK_SCHEMA,
    )
    # Deduplicate chunks so each is processed once, keeping the count to restore duplicate rows.
    chunks = (
        repartition_for_fanout(chunks, *_ROW_KEY, "chunk_no")
        .groupBy(chunks.columns)
        .count()
    )
    scanned = map_slices(
        chunks,
        functools.partial(_scan, vocabulary.pattern, chunk_chars, overlap_chars),
        f"{_CHUNK_SCHEMA}, count bigint, head array<int>, tail array<int>",
    )
    encoded_segments = _encode_text_column(
        repartition_for_fanout(
            _align_chunk_boundaries(scanned, chunk_chars), *_ROW_KEY, "piece_no"
        ),
        vocabulary,
    )
    encoded_long_texts = (
        encoded_segments.groupBy(*_ROW_KEY, "count")
        .agg(flatten(_collect_ordered("piece_no", "ids")).alias("ids"))
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    return _encode_text_column(texts.filter(~is_long), vocabulary).unionByName(
        encoded_long_texts.select("doc_id", "ids")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated raw bytes, or null if the array is null or an id is unknown.

    A token can end mid-character, so only a complete text is guaranteed to be valid UTF-8.
    """
    prepare_workers(SparkSession.active())

    def concatenate(id_lists: pa.Array) -> pa.Array:
        decoded_batches = [
            _decode_to_bytes(vocabulary, batch) for batch in split_batches([id_lists])
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *decoded_batches])

    return arrow_udf(concatenate, "binary")(ids)


def _align_chunk_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Split at each overlap's first shared boundary and return the resulting ``text`` segments."""
    doc_window = Window.partitionBy(_ROW_KEY).orderBy("chunk_no")
    shared_boundary = array_min(array_intersect("head", lag("tail").over(doc_window)))
    start = zeroifnull("cut")
    end = chunk_chars + zeroifnull(lead("cut").over(doc_window))
    return (
        chunks.withColumn(
            "cut", when(col("chunk_no") == 0, 0).otherwise(shared_boundary)
        )
        # Once an overlap fails to align, later chunks could share a boundary and both be wrong.
        .withColumn(
            "cut", when(bool_and(isnotnull("cut")).over(doc_window), col("cut"))
        )
        .withColumn("piece_no", count("cut").over(doc_window))
        .withColumn("text", substring("text", start + 1, end - start))
        .groupBy(*_ROW_KEY, "count", "piece_no")
        .agg(array_join(_collect_ordered("chunk_no", "text"), "").alias("text"))
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _encode_text_column(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``."""
    schema = f"{rows.drop('text').schema.toNullable().toDDL()}, ids array<int>"
    return map_slices(rows, functools.partial(_encode_batch, vocabulary), schema)


def _split_into_chunks(size: int, overlap: int, docs: pa.RecordBatch) -> Columns:
    texts = docs["text"].to_pylist()
    starts = [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(0, len(text), size)
    ]
    return {name: docs[name].take([i for i, _ in starts]) for name in _ROW_KEY} | {
        "chunk_no": [start // size for _, start in starts],
        "text": [texts[i][start : start + size + overlap] for i, start in starts],
    }


def _scan(pattern: str, size: int, overlap: int, chunks: pa.RecordBatch) -> Columns:
    """Find the safe boundaries in each chunk's two overlaps, as offsets from the overlap start."""
    heads, tails = [], []
    for text in chunks["text"].to_pylist():
        ends = [match.end() for match in regex.finditer(pattern, text)]
        heads.append(
            [end for end in ends if end < overlap and _is_safe_boundary(text, end)]
        )
        tails.append(
            [end - size for end in ends if end > size and _is_safe_boundary(text, end)]
        )
    return dict(zip(chunks.column_names, chunks.columns), head=heads, tail=tails)


def _is_safe_boundary(text: str, boundary: int) -> bool:
    """Check that truncating the text at ``boundary`` leaves the preceding pre-tokens unchanged.

    Boundaries after whitespace are unsafe because of the pattern's lookahead. So are those near
    unassigned code points, which regex engines on newer Unicode versions may classify differently.
    """
    if (
        not _EDGE_CHARS <= boundary <= len(text) - _EDGE_CHARS
        or text[boundary - 1].isspace()
    ):
        return False
    context = text[boundary - _EDGE_CHARS : boundary + _EDGE_CHARS]
    return "Cn" not in map(unicodedata.category, context)


def _encode_batch(vocabulary: Vocabulary, rows: pa.RecordBatch) -> Columns:
    ids = [
        _ids_of(vocabulary, text).view(np.int32) for text in rows["text"].to_pylist()
    ]
    return dict(zip(rows.column_names, rows.columns), ids=ids)


def _ids_of(vocabulary: Vocabulary, text: str) -> np.ndarray:
    try:
        return _build_encoding(vocabulary).encode_to_numpy(text)
    except ValueError:
        # tiktoken's regex engine fails on a million consecutive whitespace characters.
        no_split_encoding = _build_encoding(Vocabulary(vocabulary.ranks, "(?s).+"))
        pre_tokens = regex.finditer(vocabulary.pattern, text)
        return np.concatenate(
            [no_split_encoding.encode_to_numpy(match[0]) for match in pre_tokens]
        )


def _decode_to_bytes(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    token_lookup = _tokens_by_id(vocabulary)
    ids = id_lists.flatten()
    in_range_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_lookup))), ids, None
    )
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
        np.int32
    )
    tokens = pa.ListArray.from_arrays(
        offsets, token_lookup.take(in_range_ids), mask=id_lists.is_null()
    )
    return pc.binary_join(tokens, b"")


def _parse_merge_ranks(vocabulary: Vocabulary) -> dict[bytes, int]:
    fields = vocabulary.ranks.split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


@functools.lru_cache(maxsize=2)
def _build_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=vocabulary.pattern,
        mergeable_ranks=_parse_merge_ranks(vocabulary),
        special_tokens={},
    )


@functools.lru_cache(maxsize=1)
def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_merge_ranks(vocabulary).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
