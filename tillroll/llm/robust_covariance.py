"""Minimum covariance determinant (MCD) estimates for many groups of any size.

The MCD is the mean and covariance of the subset of points with the smallest covariance determinant,
which makes it robust to outliers. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), several random
starts run on a sample of each group, and the best is refined by concentration steps (C-steps) over
all points: select the points nearest to the current estimate, then refit on them.

Each C-step is one aggregation. Moments are summed in narrow distance bins, so the nearest points
are found without sorting a group, and even the largest group reduces to a few dozen rows.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    lit,
    log2,
    sort_array,
    sqrt,
)

from tillroll.cluster.scratch import Stage
from tillroll.llm.arrays import Ragged
from tillroll.llm.runtime import Columns, map_slices
from tillroll.llm.sampling import sample_per_group
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import HotKeys, lookup

_ESTIMATE_SCHEMA = (
    "group bigint, centre array<double>, whitening array<double>, log_volume double"
)
_INITIAL_SAMPLE_SIZE = 500
_N_STARTS = 10
_STEPS_PER_START = 4
_BINS_PER_DOUBLING = 8
# A group has converged when a C-step reduces its ellipsoid volume by less than this fraction.
_TOLERANCE = 0.01


class _Estimate(NamedTuple):
    centre: np.ndarray
    whitening: np.ndarray
    log_volume: float


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator fitted on the most central ``support`` fraction of each group.

    The square of each feature's ``resolution`` is added to its variance as regularisation, so a
    near-constant feature does not turn every point that deviates from it into an outlier.
    """

    resolution: tuple[float, ...]
    support: float = 0.75

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.resolution) <= 0:
            raise ValueError(
                "the support must be from 1/2 to below 1, and resolutions positive"
            )

    def fit(self, points: DataFrame, materialize: Stage) -> DataFrame:
        """Fit on the ``point`` arrays and return one row per ``group``, for :meth:`distance`."""
        samples = sample_per_group(points, "group", "point", _INITIAL_SAMPLE_SIZE)
        active = materialize(
            map_slices(
                _collect_by_group(samples, "point"), self._start, _ESTIMATE_SCHEMA
            )
        )
        hot_keys = HotKeys(points, "group")
        converged = [active.limit(0)]
        # Sample and full-data volumes are not comparable, so never converge on the first step.
        active = active.withColumn("log_volume", lit(math.inf))
        while not active.isEmpty():
            bins = _collect_by_group(
                self._rings(lookup(points, active, "group", hot=hot_keys)), "ring"
            )
            previous = active.selectExpr("group", "log_volume AS before")
            updated = materialize(
                map_slices(bins, self._concentrate, _ESTIMATE_SCHEMA).join(
                    previous, "group"
                )
            )
            improved = col("log_volume") < col("before") - _TOLERANCE
            converged.append(updated.filter(~improved).drop("before"))
            active = updated.filter(improved).drop("before")
        return union_by_name(converged)

    def distance(self) -> Column:
        """Return the Mahalanobis distance of ``point`` from the estimate joined to its row."""
        n = len(self.resolution)
        whitened_exprs = [
            " + ".join(
                f"whitening[{i * n + j}] * (point[{j}] - centre[{j}])"
                for j in range(i + 1)
            )
            for i in range(n)
        ]
        return sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))

    def _rings(self, points: DataFrame) -> DataFrame:
        """Aggregate moments per group and distance bin.

        Each ``ring`` array holds the bin index, then the sums of pairwise products of
        ``[1, *point]``.
        """
        factors = ["1D", *(f"point[{i}]" for i in range(len(self.resolution)))]
        sums = [
            f"sum({factors[i]} * {factors[j]})"
            for i, j in zip(*np.tril_indices(len(factors)))
        ]
        bin_index = floor(_BINS_PER_DOUBLING * log2(1 + self.distance() ** 2))
        bin_moments = array("number", *map(F.expr, sums)).alias("ring")
        return (
            points.withColumn("number", bin_index)
            .groupBy("group", "number")
            .agg(bin_moments)
        )

    def _start(self, batch: pa.RecordBatch) -> Columns:
        return _estimates_to_columns(
            batch, [self._best_start(points) for points in _to_matrices(batch)]
        )

    def _concentrate(self, batch: pa.RecordBatch) -> Columns:
        return _estimates_to_columns(
            batch, [self._from_rings(bins[:, 1:]) for bins in _to_matrices(batch)]
        )

    def _best_start(self, points: np.ndarray) -> _Estimate:
        rng = np.random.default_rng(0)
        augmented = np.column_stack([np.ones(len(points)), points])
        candidates = []
        for _ in range(_N_STARTS):
            subset = rng.permutation(augmented)[: augmented.shape[1]]
            for _ in range(_STEPS_PER_START + 1):
                estimate = self._estimate(subset.T @ subset)
                whitened = (points - estimate.centre) @ estimate.whitening.T
                distance_order = np.argsort(np.linalg.norm(whitened, axis=1))
                subset = augmented[
                    distance_order[: math.ceil(self.support * len(points))]
                ]
            candidates.append(estimate)
        return min(candidates, key=lambda estimate: estimate.log_volume)

    def _from_rings(self, bin_moments: np.ndarray) -> _Estimate:
        """Estimate from the nearest bins, partially weighting the bin at the support cutoff."""
        counts = bin_moments[:, 0]
        weights = np.clip(
            (self.support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
        )
        moments = np.zeros((len(self.resolution) + 1,) * 2)
        moments[np.tril_indices_from(moments)] = weights @ bin_moments
        return self._estimate(moments + np.tril(moments, -1).T)

    def _estimate(self, moments: np.ndarray) -> _Estimate:
        centre = moments[1:, 0] / moments[0, 0]
        scatter = self._consistency() * (
            moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
        )
        cholesky = np.linalg.cholesky(scatter + np.diag(np.square(self.resolution)))
        return _Estimate(
            centre, np.linalg.inv(cholesky), float(np.log(np.diag(cholesky)).sum())
        )

    def _consistency(self) -> float:
        """Return the consistency factor that corrects trimming bias for normally distributed data.

        The chi-squared quantile and CDF use the Wilson-Hilferty cube-root approximation.
        """
        n = len(self.resolution)
        dist_n, dist_n_plus_2 = (
            NormalDist(1 - 2 / (9 * k), (2 / (9 * k)) ** 0.5) for k in (n, n + 2)
        )
        return self.support / dist_n_plus_2.cdf(
            dist_n.inv_cdf(self.support) * (n / (n + 2)) ** (1 / 3)
        )


def _collect_by_group(df: DataFrame, array_col: str) -> DataFrame:
    return df.groupBy("group").agg(sort_array(collect_list(array_col)).alias("rows"))


def _to_matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    rows = batch["rows"].flatten()
    matrix = rows.flatten().to_numpy().reshape(len(rows), -1)
    return Ragged.of_lengths(matrix, batch["rows"].value_lengths()).rows()


def _estimates_to_columns(batch: pa.RecordBatch, estimates: list[_Estimate]) -> Columns:
    return {
        "group": batch["group"],
        "centre": [estimate.centre for estimate in estimates],
        "whitening": [estimate.whitening.ravel() for estimate in estimates],
        "log_volume": [estimate.log_volume for estimate in estimates],
    }
