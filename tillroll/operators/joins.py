"""Many-to-one joins that handle data skew by salting hot keys."""

import contextlib
import functools
import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    ifnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillroll.operators.portions import repartition_by_keys, input_sizes

Key = str | list[str]
Lookup = Callable[[DataFrame], DataFrame]

_SAMPLE_FRACTION = 0.01
# Salt buckets can hash to the same partition, so each is kept well below the mean partition size.
_SALTS_PER_PARTITION = 16


class HotKeys:
    """Detects key values that are too frequent in ``rows`` for a single shuffle partition.

    All keys are sampled lazily in one pass. Sampling errors affect balance, never correctness.
    """

    def __init__(self, rows: DataFrame, *keys: Key):
        self._rows = rows
        self._keys = [_key_columns(key) for key in keys]
        self._found: pa.Table | None = None
        self._lock = threading.Lock()

    def lanes(self, key: Key) -> DataFrame | None:
        """Return each hot value's hash (``_fingerprint``) and salt count (``_lanes``), or ``None``.

        A hot value fills over half a partition, so there are fewer than two per shuffle partition.
        """
        with self._lock:
            if self._found is None:
                self._found = self._sample()
        hot = self._found.filter(pc.field("key") == self._keys.index(_key_columns(key)))
        return (
            self._rows.sparkSession.createDataFrame(hot.drop_columns("key"))
            if hot
            else None
        )

    def with_lanes(self, rows: DataFrame, key: Key) -> DataFrame:
        """Add ``_lanes``, the salt count for each row's key, which is 1 unless the key is hot."""
        salt_counts = self.lanes(key)
        if salt_counts is None:
            return rows.withColumn("_lanes", lit(1))
        return (
            rows.withColumn("_fingerprint", xxhash64(*_key_columns(key)))
            .join(broadcast(salt_counts), "_fingerprint", "left")
            .withColumn("_lanes", ifnull("_lanes", lit(1)))
            .drop("_fingerprint")
        )

    def _sample(self) -> pa.Table:
        fingerprints = array(*[xxhash64(*key) for key in self._keys])
        counts = (
            self._rows.select(sorted({name for key in self._keys for name in key}))
            .sample(_SAMPLE_FRACTION, seed=0)
            .select(posexplode(fingerprints).alias("key", "_fingerprint"))
            .groupBy("key", "_fingerprint")
            .count()
        )
        total_partitions = len(self._keys) * shuffle_partitions(self._rows)
        partition_load = (
            col("count") / counts.agg(F.sum("count") / total_partitions).scalar()
        )
        n_salts = (
            ceil(partition_load * _SALTS_PER_PARTITION).cast("int").alias("_lanes")
        )
        hot = counts.filter((col("count") > 1) & (partition_load > 0.5))
        return hot.select("key", "_fingerprint", n_salts).toArrow()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Key,
    how: str = "inner",
    hot: HotKeys | None = None,
    portions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most a few rows per ``key``.

    A table with small inputs uses a plain join, which Spark broadcasts if size allows. Otherwise
    each hot key, including null, is salted and its table rows are replicated for every salt value.
    Pass ``hot`` to sample something cheaper than ``rows``, or to reuse one sample across several
    joins. ``portions`` is the number of partitions for a shuffle join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if has_small_inputs(table):
        return rows.join(table, key, how)
    _require_same_key_type(rows, table, key)
    hot = hot or HotKeys(rows, key)
    if hot.lanes(key) is None:
        return partitioned_join(rows, table, key, portions, how)
    return _salted_join(_add_salt(rows, key, hot), table, key, hot, how, portions)


def partitioned_join(
    rows: DataFrame,
    table: DataFrame,
    key: Key,
    portions: int | None,
    how: str = "inner",
) -> DataFrame:
    """Join using ``portions`` partitions. Intended for rows without hot keys."""
    rows, table = (
        repartition_by_keys(side, portions, *_key_columns(key))
        for side in (rows, table)
    )
    return rows.join(table, key, how)


def partitioned_aggregate(
    rows: DataFrame,
    key: Key,
    portions: int | None,
    aggregate: Callable[[DataFrame], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``key``, using ``portions`` partitions.

    Intended for mostly small groups, where map-side aggregation would fill task memory for little
    gain. Only hot keys are pre-aggregated; all other rows are shuffled first.
    """
    if not portions:
        return aggregate(rows)
    with_salt_counts = (hot or HotKeys(rows, key)).with_lanes(rows, key)
    cold_rows, hot_rows = (
        with_salt_counts.filter(predicate).drop("_lanes")
        for predicate in ("_lanes = 1", "_lanes > 1")
    )
    return aggregate(
        repartition_by_keys(cold_rows, portions, *_key_columns(key))
    ).unionByName(aggregate(hot_rows))


@contextlib.contextmanager
def repeated_lookup(rows: DataFrame, key: Key) -> Iterator[Lookup]:
    """Yield a reusable inner :func:`lookup` of ``rows``, for iterative algorithms.

    The rows are shuffled at most once and cached until the ``with`` block exits, so each join
    shuffles only its lookup table. Partitions lost with an executor are recomputed from ``rows``.
    Rows within the broadcast threshold are not worth caching, and are shuffled each time. Lookup
    tables are never broadcast, since each would then pass through the driver.
    """
    hot = HotKeys(rows, key)
    salted_key = [*_key_columns(key), "_lane"]
    cleanup = contextlib.ExitStack()

    @functools.cache
    def get_cached_rows() -> DataFrame:
        cached = (
            repartition_for_fanout(_add_salt(rows, key, hot), *salted_key)
            .sortWithinPartitions(salted_key)
            .persist()
        )
        cleanup.callback(cached.unpersist)
        return cached

    def join(table: DataFrame) -> DataFrame:
        if has_small_inputs(rows) and has_small_inputs(table):
            return rows.hint("merge").join(table, key)
        _require_same_key_type(rows, table, key)
        return _salted_join(get_cached_rows().hint("merge"), table, key, hot, "inner")

    with cleanup:
        yield join


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of a fan-out.

    Adaptive execution only sees their size before the fan-out, and would coalesce them into a few
    partitions.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, key: list[str]
) -> list[Column]:
    """Build a join condition in which null keys match each other."""
    return [left[name].eqNullSafe(right[name]) for name in key]


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(rows: DataFrame, key: Key, hot: HotKeys) -> DataFrame:
    # The salt must not depend on row order, or a retried task would assign different salts.
    non_key_cols = [name for name in rows.columns if name not in _key_columns(key)]
    salt_hash = xxhash64(spark_partition_id(), *non_key_cols[:1])
    salt = pmod(salt_hash, "_lanes").cast("int")
    return hot.with_lanes(rows, key).withColumn("_lane", salt).drop("_lanes")


def _salted_join(
    salted_rows: DataFrame,
    table: DataFrame,
    key: Key,
    hot: HotKeys,
    how: str,
    portions: int | None = None,
) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("_lanes") - 1))
    replicated = (
        hot.with_lanes(table, key).withColumn("_lane", all_salts).drop("_lanes")
    )
    return partitioned_join(
        salted_rows, replicated, [*_key_columns(key), "_lane"], portions, how
    ).drop("_lane")


def _require_same_key_type(rows: DataFrame, table: DataFrame, key: Key) -> None:
    if rows.select(key).dtypes != table.select(key).dtypes:
        raise TypeError(f"{key} must have the same type on both sides of a lookup")


def has_small_inputs(table: DataFrame) -> bool:
    """Return whether every input of ``table`` is within the broadcast threshold.

    This is only used to skip hot key detection. It does not force a broadcast, since a join of
    small inputs can be large.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return all(size <= threshold for size in input_sizes(table))


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
