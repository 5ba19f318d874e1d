"""Helpers for comparing Spark results with DuckDB results and output files."""

import contextlib
import csv
import pathlib
import re
import uuid
from collections.abc import Iterable, Iterator
from decimal import Decimal
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from tillroll.sources.schemas import SCHEMAS


def connect_duckdb(store_path: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the store's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = pathlib.Path(store_path, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def make_df(
    session: SparkSession, rows: Iterable[tuple], *column_names: str
) -> DataFrame:
    return session.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(column_names))
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_normalized(df: DataFrame) -> list[tuple]:
    """Collect rows with decimals converted to strings to keep expected values short."""
    return [
        tuple(str(v) if isinstance(v, Decimal) else v for v in row)
        for row in collect_tuples(df)
    ]


def read_csv_records(directory: pathlib.Path) -> list[list[str]]:
    """Read all part files with Python's CSV parser and return the header, then the records."""
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        records = (records or [header]) + rows
        assert header == records[0]
    return records


def read_file_contents(directory: pathlib.Path) -> dict[pathlib.Path, bytes]:
    return {
        p.relative_to(directory): p.read_bytes()
        for p in directory.rglob("*")
        if p.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_shuffle_loss(session: SparkSession) -> None:
    """Unregister all shuffle map outputs to simulate executor loss."""
    env = session._jsc.sc().env()
    env.mapOutputTracker().removeOutputsOnHost(
        env.blockManager().blockManagerId().host()
    )


def simulate_cache_loss(session: SparkSession) -> None:
    """Drop the cached partitions of every DataFrame to simulate executor loss."""
    for rdd_id in session._jsc.getPersistentRDDs():
        session._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)


@contextlib.contextmanager
def recorded_writes() -> Iterator[list[SimpleNamespace]]:
    """Record the ``plan`` and ``n_rows`` of every DataFrame Parquet write in the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        files = pathlib.Path(path.removeprefix("file:")).rglob("*.parquet")
        n_rows = sum(pq.read_metadata(file).num_rows for file in files)
        writes.append(
            SimpleNamespace(plan=get_physical_plan(writer._df), n_rows=n_rows)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield writes


@contextlib.contextmanager
def rows_scanned(session: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows read from files by tasks in the block. ``total`` is populated on exit."""
    sc = session._jsc.sc()
    first_stage_id = _next_stage_id(session)
    scanned = SimpleNamespace(total=0)
    yield scanned
    for stage_id in range(first_stage_id, _next_stage_id(session) - 1):
        scanned.total += sc.statusStore().lastStageAttempt(stage_id).inputRecords()


def _next_stage_id(session: SparkSession) -> int:
    sc, tag = session.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    session.range(1).collect()
    sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds) + 1


def _non_float_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row if not isinstance(value, float)]
