"""Vectorized word and character operations on batches of text, backed by flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio, the standard odd multiplier for bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` starts at ``values[offsets[i]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0)
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded words and return the indices and the dictionary.

    Words are delimited by ASCII whitespace. A null text yields an empty row.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "").to_numpy(zero_copy_only=False)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    lengths = Ragged.of_lengths(is_word, tokens.value_lengths()).count(is_word)
    return Ragged.of_lengths(words.indices.to_numpy(), lengths), words.dictionary


def hash_words(texts: pa.Array) -> Ragged:
    """Return the 64-bit hash of each word in each text."""
    word_indices, dictionary = split_words(texts)
    word_bytes = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return Ragged(hashes[word_indices.values], word_indices.offsets)


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for start in range(window_size):
        hashes += values[start : start + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert each text to Unicode code points. A null text yields an empty row."""
    strings = texts.fill_null("").to_pylist()
    values = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(values, list(map(len, strings)))
