"""Per-document text statistics and the feature vectors used by the quality models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from tillroll.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    to_code_points,
    hash_windows,
    hash_words,
)
from tillroll.llm.runtime import Columns, map_slices

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_echoes",
)

_SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_REPEAT_WINDOW = 8


class Feature(NamedTuple):
    """A SQL expression over the counts, and the smallest change that is meaningful for quality."""

    sql: str
    resolution: float


# Log and square-root transforms make lengths and ratios approximately normal.
FEATURES = {
    "length": Feature("ln(1 + n_words)", 0.5),
    "word_length": Feature("ln((1 + word_chars) / (1 + n_words))", 0.05),
    "symbols": Feature("sqrt(n_symbols / (1 + word_chars))", 0.03),
    "non_letters": Feature("sqrt((word_chars - n_letters) / (1 + word_chars))", 0.05),
    "capitals": Feature("sqrt(n_capitals / (1 + n_letters))", 0.05),
    "repeated_lines": Feature("sqrt(n_dup_lines / (1 + n_lines))", 0.15),
    "repeated_words": Feature("sqrt(n_repeat_words / (1 + n_words))", 0.15),
    "echoes": Feature("sqrt(n_echoes / (1 + n_words))", 0.05),
}


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``COUNT_COLUMNS`` of each full text (all 0 if null).

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    duplicates of an earlier line, ``n_symbols`` characters in ``#*$%&|<>``, ``n_echoes``
    consecutive duplicate words, and ``n_repeat_words`` words covered by a repeated 8-gram.
    """
    passthrough_ddl = docs.select(*passthrough_cols).schema.toNullable().toDDL()
    schema = ", ".join([passthrough_ddl, *(f"{name} bigint" for name in COUNT_COLUMNS)])
    return map_slices(docs.select(*passthrough_cols, "text"), _compute_counts, schema)


def feature_vector() -> Column:
    """Return ``FEATURES`` as an array column over the output of :func:`compute_text_statistics`."""
    return array(*[expr(feature.sql) for feature in FEATURES.values()])


def _compute_counts(docs: pa.RecordBatch) -> Columns:
    words = hash_words(docs["text"])
    code_points = to_code_points(docs["text"])
    characters = code_points.values.view("<U1")
    lines_per_doc = [
        [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
        for text in docs["text"].fill_null("").to_pylist()
    ]
    return dict(
        zip(docs.column_names, docs.columns),
        n_words=words.lengths(),
        word_chars=code_points.lengths()
        - code_points.count(_is_in_charset(code_points.values, _WHITE_SPACE)),
        n_symbols=code_points.count(_is_in_charset(code_points.values, _SYMBOLS)),
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_doc],
        n_repeat_words=words.count(_in_repeated_window(words)),
        n_lines=[len(lines) for lines in lines_per_doc],
        n_letters=code_points.lengths()
        - code_points.count(~np.strings.isalpha(characters)),
        n_capitals=code_points.count(np.strings.isupper(characters)),
        n_echoes=[
            np.count_nonzero(doc_words[1:] == doc_words[:-1])
            for doc_words in words.rows()
        ],
    )


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    return np.logical_or.reduce(
        [code_points == ord(character) for character in charset]
    )


def _in_repeated_window(words: Ragged) -> np.ndarray:
    hashes = hash_windows(words.values, _REPEAT_WINDOW)
    doc_indices = words.row_numbers()
    starts = np.flatnonzero(
        doc_indices[: len(hashes)] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    window_keys = (
        hashes[starts] + doc_indices[starts].astype(np.uint64) * HASH_MULTIPLIER
    )
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(doc_indices), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
