"""Parameters and recall estimates for a Chosen Path similarity join."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

N_MINHASHES = 128

# Fraction of the false-negative budget allocated to the sketch prefilter.
_PREFILTER_MISS_RATE = 0.001


@dataclass(frozen=True)
class ChosenPaths:
    """Configuration for finding sets with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold in the deepest
    node. Recall is higher for more similar pairs and shallower nodes. Nodes with up to ``leaf_size``
    documents are compared exhaustively, as are larger nodes at ``max_depth``.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 2048
    max_depth: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if not (Fraction(1, 2) <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 1/2 to 1, and the recall between 0 and 1"
            )
        if self.leaf_size < 2 or self.max_depth < 1 or self.shingle_words < 1:
            raise ValueError(
                "a leaf needs two documents, a tree a level and a shingle a word"
            )

    @property
    def second_branch(self) -> float:
        """The probability that a node branches on two MinHash values instead of one.

        Chosen so that a pair at the threshold shares one child on average, at any depth.
        """
        return float(1 / self.threshold - 1)

    @property
    def dense_above(self) -> float:
        """The mean similarity at which branching replicates a node about as fast as it splits it."""
        return 0.9 * float(self.threshold)

    @property
    def sketch_distance(self) -> int:
        """The maximum Hamming distance allowed between 1-bit sketches of a pair at the threshold."""
        cdf = np.cumsum(_binomial_pmf(float(1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - _PREFILTER_MISS_RATE * (1 - self.recall)))

    def trees_needed(self, depth: int) -> int:
        """Return the number of independent trees of this depth needed for the target recall."""
        agreement = np.arange(N_MINHASHES + 1) / N_MINHASHES
        p_collision = np.ones_like(agreement)
        for _ in range(depth):
            p_split = 1 - agreement * p_collision
            p_collision = (
                1 - (1 - self.second_branch) * p_split - self.second_branch * p_split**2
            )
        p_miss = _binomial_pmf(float(self.threshold))
        n_trees = 0
        while p_miss.sum() > (1 - _PREFILTER_MISS_RATE) * (1 - self.recall):
            p_miss = p_miss * (1 - p_collision)
            n_trees = n_trees + 1
        return n_trees


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``N_MINHASHES`` trials with success probability ``p``."""
    n = N_MINHASHES
    return np.array([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
