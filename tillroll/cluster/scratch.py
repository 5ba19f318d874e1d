"""Staging of intermediate results on shared storage, where they survive executor loss.

Each application writes to its own new directory under ``spark.checkpoint.dir``. Only that
directory is deleted when the application exits.
"""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.cluster.concurrency import run_concurrently
from tillroll.cluster.files import ClusterPath

Stage = Callable[..., DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{_get_application_folder(spark, _get_scratch_root(spark))}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads them back.

    This truncates the lineage, lets each reader prune columns, and gives the planner accurate size
    statistics. Row order is not preserved; see :func:`checkpoint`.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextlib.contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`stage` function whose files are deleted when the ``with`` block exits.

    The function accepts Parquet writer options as an optional second argument.
    """
    with _get_application_folder(spark, _get_scratch_root(spark)).new_folder_for_now(
        "stage"
    ) as temp_dir:
        yield lambda rows, options=None: _materialize_to_parquet(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", options
        )


@contextlib.contextmanager
def temporary_stage(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of a ``with`` block, for jobs that run indefinitely."""
    with temporary_stages(rows.sparkSession) as stage_fn:
        yield stage_fn(rows)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, stage, dfs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and row order. Spark manages the files."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@functools.lru_cache(maxsize=32)
def _get_application_folder(spark: SparkSession, parent: str) -> ClusterPath:
    return ClusterPath(spark, parent).new_folder_until_exit("tillroll")


def _materialize_to_parquet(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
