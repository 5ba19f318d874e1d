"""Linear support vector machines on hashed character n-grams, trained within a single task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import Ragged, to_code_points, hash_windows

_FEATURE_BITS = 16
_NGRAM_LENGTHS = (1, 2, 3)
_REGULARIZATION_C = 10.0
_TOLERANCE = 0.01


class SparseUnitVector(NamedTuple):
    """The indices and values of an L2-normalized sparse vector. May be empty."""

    places: np.ndarray
    values: np.ndarray


def build_ngram_vectors(texts: pa.Array) -> list[SparseUnitVector]:
    """Vectorize each full text as the square roots of its relative n-gram frequencies.

    Text is lowercased and each run of non-letters is collapsed to one space. Texts with no letters
    produce empty vectors.
    """
    code_points = to_code_points(pc.utf8_lower(texts))
    letters = np.where(
        np.strings.isalpha(code_points.values.view("<U1")), code_points.values, ord(" ")
    )
    return [
        _build_ngram_vector(text)
        for text in Ragged(letters, code_points.offsets).rows()
    ]


def fit_svm(vectors: list[SparseUnitVector], labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss on non-empty vectors labelled 1 or -1.

    Uses dual coordinate descent (Hsieh et al., ICML 2008), which converges linearly.
    """
    weights = np.zeros(2**_FEATURE_BITS)
    duals = np.zeros(len(vectors))
    diagonal = 1 / (2 * _REGULARIZATION_C)
    rng = np.random.default_rng(0)
    max_step = np.inf
    while max_step > _TOLERANCE:
        max_step = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            gradient = labels[i] * (weights[indices] @ values) - 1 + diagonal * duals[i]
            step = max(-gradient / (1 + diagonal), -duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
    return weights.astype(np.float32)


def _build_ngram_vector(text: np.ndarray) -> SparseUnitVector:
    space = np.full(1, ord(" "), np.uint64)
    is_letter = np.append(text != ord(" "), False)
    if not is_letter.any():
        return SparseUnitVector(np.zeros(0, np.intp), np.zeros(0))
    padded = np.append(space, np.append(text, space)[is_letter | np.roll(is_letter, 1)])
    ngrams = np.concatenate([hash_windows(padded, n) for n in _NGRAM_LENGTHS]) >> (
        64 - _FEATURE_BITS
    )
    indices, counts = np.unique(ngrams.astype(np.uint32), return_counts=True)
    return SparseUnitVector(indices.astype(np.intp), np.sqrt(counts / len(ngrams)))
