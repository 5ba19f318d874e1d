"""Restore referential integrity in a copy of the store so that joins do not drop revenue."""

import functools
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, ifnull, isnull, lit, nullif

from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.scratch import new_scratch_path, stage
from tillroll.functions.money import line_cents, revenue_column
from tillroll.functions.nulls import all_not_null
from tillroll.operators.combine import union_by_name
from tillroll.plans.sales import sum_columns
from tillroll.sources.schemas import FOREIGN_KEYS
from tillroll.sources.store import Source, Store, StoreError

# Maps each parent table reachable from invoice lines to its child table and their join key.
_CHILD_REFERENCES = {
    parent: (child, key) for child, key, parent in FOREIGN_KEYS if parent != "employees"
}
_TABLES = ["invoice_lines", *_CHILD_REFERENCES]


def store_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a repaired store to a new directory and return a summary of the placeholders added.

    Each orphaned foreign key gets a parent row with only its id set. Each parent table also gets
    one default row, to which null foreign keys are mapped. Its sentinel id is -1 if unused, and its
    ``missing_id`` is null. ``n_references`` counts the rows that reference a placeholder;
    ``n_lines`` and ``revenue`` total the sales that reference it directly or transitively.
    """
    store = Store.of(spark, source).check(_TABLES)
    output = output or new_scratch_path(spark, "repaired")
    unused_ids = run_concurrently(
        spark, functools.partial(_find_unused_id, store), _CHILD_REFERENCES
    )
    sentinel_ids = dict(zip(_CHILD_REFERENCES, unused_ids))

    def write_table(name: str) -> None:
        _repair_table(store, name, sentinel_ids).write.parquet(
            f"{output}/{name}.parquet"
        )

    run_concurrently(spark, write_table, _TABLES)
    repaired = Store(spark, output)
    placeholders = stage(
        union_by_name(
            _find_placeholder_ids(store, repaired, *name_and_id)
            for name_and_id in sentinel_ids.items()
        )
    )
    if unresolved := placeholders.filter(isnull("is_stored")).first():
        raise StoreError(
            f"a reference to {unresolved.table_name} is still broken in {output}"
        )
    return placeholders.drop("is_stored")


def _find_unused_id(store: Store, name: str) -> int:
    child, key = _CHILD_REFERENCES[name]
    used_ids = store.table(name).select(key).union(store.table(child).select(key))
    candidate, rng = -1, random.Random(0)
    while used_ids.filter(col(key) == candidate).count():
        candidate = -rng.getrandbits(62)
    return candidate


def _repair_table(store: Store, name: str, sentinel_ids: dict[str, int]) -> DataFrame:
    df = store.table(name)
    if name in _CHILD_REFERENCES:
        child, key = _CHILD_REFERENCES[name]
        referenced_ids = (
            store.table(child).select(key).filter(all_not_null(key)).distinct()
        )
        default_row = store.spark.range(
            sentinel_ids[name], sentinel_ids[name] + 1, 1, 1
        ).toDF(key)
        df = union_by_name([df, referenced_ids.join(df, key, "left_anti"), default_row])
    for parent, (child, key) in _CHILD_REFERENCES.items():
        if child == name:
            df = df.withColumn(key, ifnull(key, lit(sentinel_ids[parent])))
    return df


def _find_placeholder_ids(
    store: Store, repaired: Store, name: str, sentinel_id: int
) -> DataFrame:
    """Return ids that are stored or referenced after repair but missing from the source table."""
    _, key = _CHILD_REFERENCES[name]
    stored_ids = repaired.table(name).select(key, lit(True).alias("is_stored"))
    return (
        stored_ids.join(_aggregate_references(repaired, name), key, "full")
        .join(store.table(name), key, "left_anti")
        .fillna(0, ["n_references", "n_lines", "cents"])
        .withColumns(
            {"table_name": lit(name), "missing_id": nullif(key, lit(sentinel_id))}
        )
        .select(
            "table_name",
            "missing_id",
            "n_references",
            "n_lines",
            revenue_column(),
            "is_stored",
        )
    )


def _aggregate_references(store: Store, name: str) -> DataFrame:
    """Count the child rows per parent id and roll up their invoice line counts and cents."""
    child, key = _CHILD_REFERENCES[name]
    if child == "invoice_lines":
        child_df = store.invoice_lines.withColumns(
            {"n_lines": lit(1), "cents": line_cents()}
        )
    else:
        child_df = store.table(child).join(
            _aggregate_references(store, child), _CHILD_REFERENCES[child][1], "left"
        )
    return child_df.groupBy(key).agg(
        count("*").alias("n_references"), *sum_columns("n_lines", "cents")
    )
