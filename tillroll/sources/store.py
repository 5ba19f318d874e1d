"""Load the store's tables by name and enforce their declared schemas."""

from __future__ import annotations

import copy
import functools
import os
import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.types import FractionalType, IntegralType, StructType, TimestampType

from tillroll.cluster.files import ClusterPath
from tillroll.cluster.scratch import stage
from tillroll.operators.joins import HotKeys
from tillroll.operators.portions import estimate_partition_count
from tillroll.sources.schemas import FOREIGN_KEYS, SCHEMAS, STORE_TABLES


class StoreError(Exception):
    """A location, table or column is missing or unusable."""


def _table_property(name: str) -> property:
    return property(lambda store: store.table(name), doc=f"The ``{name}`` table.")


class Store:
    """The tables at ``<location>/<table>.<file_format>``, each a file or a directory of files.

    ``options`` are passed to Spark's reader. ``frames`` supplies DataFrames directly, from a
    catalog, JDBC or an upstream job, overriding the tables at the location. Tables are loaded
    lazily and are read-only.
    """

    artists = _table_property("artists")
    albums = _table_property("albums")
    tracks = _table_property("tracks")
    genres = _table_property("genres")
    media_types = _table_property("media_types")
    customers = _table_property("customers")
    employees = _table_property("employees")
    invoices = _table_property("invoices")
    invoice_lines = _table_property("invoice_lines")
    invoice_line_changes = _table_property("invoice_line_changes")
    invoice_uploads = _table_property("invoice_uploads")

    def __init__(
        self,
        spark: SparkSession,
        location: str | os.PathLike | None = None,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = None if location is None else os.fspath(location)
        self._format = file_format
        self._options = dict(options or {})
        self._tables = {
            name: _conform_to_schema(name, df) for name, df in (frames or {}).items()
        }
        self._supplied = set(self._tables)
        self._bucketed = False
        self._schemas: dict[str, StructType] = {}
        self._hot_keys: dict[str, HotKeys] = {}
        self._shared: dict[Callable, DataFrame] | None = None
        self._also_shared: tuple[Callable, ...] = ()
        self._locks: dict[Callable, threading.Lock] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Store:
        """Return ``source`` if it is a store, otherwise open the Parquet store at that path."""
        return source if isinstance(source, cls) else cls(spark, source)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Store:
        """Create a store from a database in the session's catalog."""
        names = [
            name for name in SCHEMAS if spark.catalog.tableExists(f"{database}.{name}")
        ]
        store = cls(
            spark, frames={name: spark.table(f"{database}.{name}") for name in names}
        )
        if "invoice_lines" in names:
            columns = spark.catalog.listColumns(f"{database}.invoice_lines")
            store._bucketed = any(column.isBucket for column in columns)
        return store

    def has(self, name: str) -> bool:
        """Return whether the table was supplied or exists at the store's location."""
        return name in self._tables or (
            self.location is not None and self._path(name).exists()
        )

    def table(self, name: str) -> DataFrame:
        """Return a table conformed to its declared schema."""
        if name not in self._tables:
            path = self._find(name)
            schema = self._schema_at(path, name)
            df = self.spark.read.load(str(path), self._format, schema, **self._options)
            self._tables[name] = _conform_to_schema(name, df)
        return self._tables[name]

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Return a stream of the table's existing and new files, or the supplied stream."""
        if name in self._supplied:
            if not self._tables[name].isStreaming:
                raise StoreError(f"the frame supplied for {name} is not a stream")
            return self._tables[name]
        path = self._find(name)
        is_empty_dir = path.is_dir() and not path.names()
        schema = SCHEMAS[name] if is_empty_dir else self._schema_at(path, name)
        # The file stream source requires a directory or glob, so match a single file with a glob.
        pattern = (
            str(path) if path.is_dir() else f"{self.location}/{{{name}}}.{self._format}"
        )
        df = self.spark.readStream.load(
            pattern, self._format, schema, **self._options | options
        )
        return _conform_to_schema(name, df)

    def hot_keys(self, name: str) -> HotKeys:
        """Return a table's skewed foreign key values. All joins on this store share one sample."""
        foreign_keys = [column for table, column, _ in FOREIGN_KEYS if table == name]
        return self._hot_keys.setdefault(name, HotKeys(self.table(name), *foreign_keys))

    def portions(self, growth: int = 1) -> int | None:
        """Return :func:`estimate_partition_count` for the invoice lines.

        Return ``None`` if they are bucketed, to preserve the bucketing.
        """
        return (
            None
            if self._bucketed
            else estimate_partition_count(self.invoice_lines, growth)
        )

    def check(self, names: Iterable[str] = STORE_TABLES) -> Store:
        """Validate the given tables (all nine by default), raising :class:`StoreError` if invalid."""
        for name in names:
            self.table(name)
        return self

    def sharing(self, *shareable_plans: Callable[[Store], DataFrame]) -> Store:
        """Return a copy for multi-report jobs that computes each :func:`shared` plan only once.

        The :func:`shareable` plans in ``shareable_plans`` are also computed only once.
        """
        store = copy.copy(self)
        store._shared, store._also_shared, store._locks = {}, shareable_plans, {}
        return store

    def shares(self, plan: Callable[[Store], DataFrame]) -> bool:
        """Return whether result reuse is enabled for this :func:`shareable` plan."""
        return plan in self._also_shared

    def result_of(self, plan: Callable[[Store], DataFrame]) -> DataFrame:
        """Apply ``plan`` to this store. With :meth:`sharing`, stage the result on first use."""
        if self._shared is None:
            return plan(self)
        with self._locks.setdefault(plan, threading.Lock()):
            if plan not in self._shared:
                self._shared[plan] = stage(plan(self))
            return self._shared[plan]

    def _path(self, name: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self.location}/{name}.{self._format}")

    def _find(self, name: str) -> ClusterPath:
        if self.location is None:
            raise StoreError(
                f"table {name} was not supplied, and the store has no location"
            )
        path = self._path(name)
        if not path.exists():
            if not ClusterPath(self.spark, self.location).exists():
                raise StoreError(f"location {self.location} does not exist")
            raise StoreError(f"table {name} is missing: there is no {path}")
        return path

    def _schema_at(self, path: ClusterPath, name: str) -> StructType:
        """Infer a table's schema and cache it, since inference triggers a Spark job."""
        if name not in self._schemas:
            try:
                df = self.spark.read.load(str(path), self._format, **self._options)
            except AnalysisException as error:
                raise StoreError(f"table {name} cannot be read from {path}") from error
            self._schemas[name] = df.schema
        return self._schemas[name]


Source = Store | str | os.PathLike


def shared(plan: Callable[[Store], DataFrame]) -> Callable[[Store], DataFrame]:
    """Mark a plan for reuse across reports. Its result should be much smaller than its input."""

    @functools.wraps(plan)
    def wrapper(store: Store) -> DataFrame:
        return store.result_of(plan)

    return wrapper


def shareable(plan: Callable[[Store], DataFrame]) -> Callable[[Store], DataFrame]:
    """Mark a plan to be staged only in jobs that opt in through :meth:`Store.sharing`."""

    @functools.wraps(plan)
    def wrapper(store: Store) -> DataFrame:
        return store.result_of(plan) if store.shares(wrapper) else plan(store)

    return wrapper


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    if name not in SCHEMAS:
        raise StoreError(f"there is no table named {name}")
    if df.schema == SCHEMAS[name]:
        return df
    source_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in SCHEMAS[name]:
        src_type = source_types.get(field.name)
        if src_type is None:
            raise StoreError(f"table {name} has no column {field.name}")
        if isinstance(field.dataType, IntegralType) and isinstance(
            src_type, FractionalType
        ):
            raise StoreError(
                f"column {field.name} of table {name} must hold whole numbers"
            )
        column = (
            _to_utc_ntz(field.name)
            if isinstance(src_type, TimestampType)
            else df[field.name]
        )
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(columns)


def _to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC. A cast would use the session time zone."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(timestamp_col) * microsecond
