"""Token ids stored as Parquet list columns, laid out for selective reads::

    <path>/tokens/part-*.parquet    doc_id, shard, offset, n_tokens, ids
    <path>/shards/part-*.parquet    shard, shard_start, shard_tokens

Each file is a shard, and shards are range-partitioned by ascending document id. Files are sorted by
``doc_id`` and ``offset``, so row group statistics and page indexes let readers skip to the few
pages that contain a document or token range. Reads that need only lengths and offsets prune the
``ids`` column. The shard index is written last and marks the dataset as complete.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillroll.llm.arrays import Ragged
from tillroll.llm.runtime import Columns, map_partitions, split_batches
from tillroll.llm.word_encoder import encoder_for

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding, compression, row group and page settings for token files.

    With ``dictionary`` encoding, the bit width depends on the number of distinct token ids in the
    row group. ``delta`` bit-packs the differences between consecutive ids. Document ids and offsets
    are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 64
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Check page sizes frequently because document lengths vary widely.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory.

    ``tokenizer`` is a JSON tokenizer definition for the ``tokenizers`` library. Null text is
    treated as empty and produces only ``end_id``. Every row is written: null document ids sort
    first, and rows with duplicate ids are ordered by text.
    """
    sharded_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    tokens = map_partitions(
        sharded_docs, functools.partial(_encode_shard, tokenizer, end_id), _TOKEN_SCHEMA
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    written_tokens = _read_tokens(docs.sparkSession, path)
    shard_sizes = written_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    return _with_global_offset(_read_tokens(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets ``[start, stop)``, as one slice per document."""
    shards = _read_shards(spark, path)
    overlapping = shards.filter(
        f"shard_start < {stop:d} AND shard_start + shard_tokens > {start:d}"
    )
    bounds = overlapping.agg(
        F.min("shard"), F.min("shard_start"), F.max("shard"), F.max("shard_start")
    )
    first_shard, first_start, last_shard, last_start = (
        lit(bound).cast("bigint") for bound in bounds.first()
    )

    shard, offset = col("shard"), col("offset")
    tokens = _read_tokens(spark, path)
    preceding_docs = tokens.filter(
        (shard == first_shard) & (offset <= start - first_start)
    )
    first_doc_offset = preceding_docs.agg(zeroifnull(F.max(offset))).first()[0]
    start_filter = (shard > first_shard) | (
        (shard == first_shard) & (offset >= first_doc_offset)
    )
    stop_filter = (shard < last_shard) | (
        (shard == last_shard) & (offset < stop - last_start)
    )

    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    sliced_ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    return (
        _with_global_offset(tokens.filter(start_filter & stop_filter), shards)
        .filter(length > 0)
        .select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            sliced_ids.alias("ids"),
        )
    )


def _encode_shard(
    tokenizer: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    batch_offset = 0
    for docs in split_batches(batches, _SLICE_BYTES):
        encoded = encoder_for(tokenizer).encode(docs["text"])
        ids_with_eos = np.insert(encoded.values, encoded.offsets[1:], end_id)
        ids = Ragged.of_lengths(ids_with_eos, encoded.lengths() + 1)
        yield {
            "doc_id": docs["doc_id"],
            "shard": docs["shard"],
            "offset": batch_offset + ids.offsets[:-1],
            "n_tokens": ids.lengths(),
            "ids": ids.to_arrow(),
        }
        batch_offset += len(ids_with_eos)
        pa.default_memory_pool().release_unused()


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _with_global_offset(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    """Add the global token offset as ``start``.

    The shard index is broadcast because it has at most one row per shuffle partition.
    """
    start = (col("shard_start") + col("offset")).alias("start")
    return tokens.join(broadcast(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )
