"""Tests for store loading, CSV files, versioned tables and scratch storage."""

import itertools
import pathlib
import threading
from datetime import datetime
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.stores import write_table
from tests.support import make_df, collect_normalized, collect_tuples
from tillroll import Store, StoreError
from tillroll.cluster.files import ClusterPath
from tillroll.cluster.scratch import (
    _get_scratch_root,
    new_scratch_path,
    stage,
    temporary_stage,
)
from tillroll.jobs.load import dataset_load
from tillroll.sources.tables import VersionedTable


def test_errors_report_missing_location_table_or_column(spark, tmp_path):
    with pytest.raises(StoreError, match="location .*nowhere does not exist"):
        dataset_load(spark, tmp_path / "nowhere")
    write_table(tmp_path / "artists.parquet", "artists", [])
    with pytest.raises(StoreError, match="table albums is missing"):
        dataset_load(spark, tmp_path)
    write_table(tmp_path / "albums.parquet", "artists", [])
    with pytest.raises(StoreError, match="table albums has no column album_id"):
        dataset_load(spark, tmp_path)


def test_casts_input_dataframes_to_schema_and_rejects_fractional_quantities(spark):
    lines = spark.sql("""
        SELECT 'extra' AS note, 0.99D AS unit_price, 2L AS quantity,
               1 AS invoice_line_id, '7' AS invoice_id, NULL AS track_id
    """)
    assert collect_normalized(
        Store(spark, frames={"invoice_lines": lines}).invoice_lines
    ) == [(1, 7, None, "0.99", 2)]
    with pytest.raises(StoreError, match="not a stream"):
        Store(spark, frames={"invoice_lines": lines}).stream("invoice_lines")
    with pytest.raises(StoreError, match="quantity .* whole numbers"):
        Store(spark, frames={"invoice_lines": lines.withColumn("quantity", lit(1.5))})


@pytest.mark.parametrize(
    ("file_format", "moment"),
    [
        ("parquet", "TIMESTAMP '2024-03-01 00:30:00Z'"),
        ("parquet", "TIMESTAMP_NTZ '2024-03-01 00:30:00'"),
        ("orc", "TIMESTAMP_NTZ '2024-03-01 00:30:00'"),
        ("orc", "TIMESTAMP '2024-03-01 00:30:00Z'"),
    ],
)
def test_stored_timestamps_ignore_session_time_zone(
    strained, tmp_path, file_format, moment
):
    columns = f"1 AS invoice_id, 1 AS customer_id, {moment} AS invoice_date, 1 AS total"
    strained.sql(f"SELECT {columns}").write.save(
        f"{tmp_path}/invoices.{file_format}", file_format
    )
    invoices = Store(strained, tmp_path, file_format=file_format).invoices
    assert collect_normalized(invoices) == [(1, 1, datetime(2024, 3, 1, 0, 30), "1.00")]


def test_upserts_deletes_and_compaction_preserve_version_history(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "k string, v bigint", key=["k"], compact_every=3
    )
    batches = [
        [("a", 1, False), (None, 2, False), ("never", 0, True)],
        [("a", 3, False), ("b", 4, False)],
        [("a", 0, True), (None, 5, False)],
        [("b", 0, True), ("c", 6, False)],
        [("a", 7, False)],
    ]
    snapshots = [{}]
    for rows in batches:
        table.upsert(make_df(spark, rows, "k", "v", "gone"), deleted="gone")
        merged = snapshots[-1] | {
            key: None if is_deleted else value for key, value, is_deleted in rows
        }
        snapshots.append(
            {key: value for key, value in merged.items() if value is not None}
        )
    assert len(table.live_folders()) == 2
    for version, expected in enumerate(snapshots):
        rows = collect_tuples(table.read(before=version))
        assert len(rows) == len(expected) and dict(rows) == expected


def test_appends_are_idempotent_per_version_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for version in (0, 1, 1, 2, 2, 3):
        assert collect_tuples(
            table.append(spark.range(version, version + 1), version)
        ) == [(version,)]
        assert sorted(collect_tuples(table.read(before=version))) == [
            (i,) for i in range(version)
        ]
    with pytest.raises(ValueError, match="cannot go back"):
        table.append(spark.range(1), 0)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = pathlib.Path(spark.conf.get("spark.checkpoint.dir"))
    files = stage(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_dir.as_uri()) for file in files)


def test_temporary_stage_deletes_files_on_exit(spark):
    with temporary_stage(spark.range(3)) as staged_df:
        files = [pathlib.Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_local_session_uses_spark_context_checkpoint_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: "hdfs:///checkpoints"
    )
    assert (
        _get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
        == "hdfs:///checkpoints"
    )


def test_new_store_detects_schema_change_at_same_path(spark, tmp_path):
    table_dir = tmp_path / "genres.parquet"
    table_dir.mkdir()
    for dtype in ("int32", "int64"):
        genres = pa.table({"genre_id": pa.array([1], dtype), "genre_name": ["Pop"]})
        pq.write_table(genres, table_dir / "part.parquet")
        assert collect_tuples(Store(spark, tmp_path).genres) == [(1, "Pop")]


def test_renames_part_files_concurrently_and_skips_other_files(
    spark, tmp_path, monkeypatch
):
    for name in ("part-0.txt", "part-1.txt", "_SUCCESS"):
        (tmp_path / name).write_text(name)
    barrier = threading.Barrier(2, timeout=30)
    original_move_to = ClusterPath.move_to

    def move_after_barrier(path: ClusterPath, target: ClusterPath) -> None:
        barrier.wait()
        original_move_to(path, target)

    monkeypatch.setattr(ClusterPath, "move_to", move_after_barrier)
    ClusterPath(spark, str(tmp_path)).rename_parts(".txt", ".csv")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "part-0.csv": "part-0.txt",
        "part-1.csv": "part-1.txt",
        "_SUCCESS": "_SUCCESS",
    }
