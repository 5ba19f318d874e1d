"""Token id checksums for comparing encodings without transferring the full arrays."""

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType

from tillroll.llm.arrays import Ragged


@arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of token ids packed as little-endian 32-bit integers."""
    return pa.array(map(zlib.crc32, _pack_token_ids(ids)), pa.int64())


@arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """Return the lowercase hex SHA-256 of token ids packed as little-endian 32-bit integers."""
    return pa.array(
        (hashlib.sha256(row).hexdigest() for row in _pack_token_ids(ids)), pa.string()
    )


def _pack_token_ids(ids: pa.ListArray) -> Iterator[bytes]:
    return (row.astype("<u4").tobytes() for row in Ragged.of_lists(ids).rows())
