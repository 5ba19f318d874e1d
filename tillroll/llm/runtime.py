"""Runtime helpers for staging intermediate results and running Python code on executors."""

import contextlib
import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.cluster.files import ClusterPath
from tillroll.cluster.scratch import Stage, new_scratch_path, temporary_stages
from tillroll.session import overridden

Columns = Mapping[str, Sequence]

_SLICE_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "tillroll-tasks.zip"
# Every step writes a staged table, so its shuffle files can be cleaned up immediately.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_archive_lock = threading.Lock()


@contextlib.contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames on shared storage until the ``with`` block exits."""
    with overridden(spark, _STEP_SETTINGS), temporary_stages(spark) as materialize:
        yield materialize


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of a few megabytes to bound its memory usage."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Ship this package and run ``func``, which yields column mappings, with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    to_batch = functools.partial(pa.record_batch, schema=to_arrow_schema(spark_schema))
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), spark_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if batch.nbytes > max_bytes and len(batch) > 1:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without having it installed.

    Also cap the Arrow batch size to limit worker memory, unless the session already sets it.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))
    with _archive_lock:
        if any(file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files("tillroll"), "tillroll")
        path = ClusterPath(spark, new_scratch_path(spark, "library")) / _ARCHIVE_NAME
        path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(path))


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
