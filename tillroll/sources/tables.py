"""Versioned Parquet tables with atomic writes.

Each write goes to a new directory and becomes visible only once its empty commit marker exists::

    <table>/000000007-changes-<id>/part-*.parquet
    <table>/_commits/000000007-changes-<id>

A job that fails mid-write leaves the previous version readable, and files are never overwritten,
renamed or deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillroll.cluster.files import ClusterPath
from tillroll.operators.joins import null_safe_join_condition
from tillroll.operators.ranking import top_k_per_group

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
# Compact changes into a new snapshot once they reach this fraction of the last snapshot's size.
_COMPACTION_THRESHOLD = 0.25
# A Parquet page is the smallest unit that predicate pushdown can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 4096}


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable:
    """A merge-on-read table made up of the latest snapshot and the changes committed after it.

    Writes use the next version number unless one is given. Streaming jobs pass their batch id as
    the version and read ``before`` it, which makes batch retries idempotent. Each write is sorted
    by ``sort_by``, so filters on those columns can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_every: int = 20,
        sort_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = ClusterPath(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._compact_every = compact_every
        self._sort_by = list(sort_by)
        self._compression = compression

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max((commit.version for commit in self._commits()), default=None)

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``where`` is applied to each commit before merging, so if one version of a key matches the
        predicate, all later versions must match it too.
        """
        commits = self._live_commits(before)
        snapshot = self._scan([c for c in commits if c.kind == _SNAPSHOT]).filter(where)
        change_commits = [commit for commit in commits if commit.kind == _CHANGES]
        if not change_commits:
            return snapshot
        if not self.key:
            return snapshot.unionByName(self._scan(change_commits).filter(where))
        changes = self._scan(change_commits, with_marks=True).filter(where)
        if len(change_commits) > 1:
            changes = top_k_per_group(changes, self.key, 1, [desc("_version")])
        unchanged = snapshot.join(
            changes, null_safe_join_condition(snapshot, changes, self.key), "left_anti"
        )
        return unchanged.unionByName(self._remaining(changes))

    def keys_written(self, since: int, where: Column | str = "true") -> DataFrame:
        """Return the keys of rows matching ``where`` written in version ``since`` or later.

        The result may include other keys as well.
        """
        commits = [commit for commit in self._commits() if commit.version >= since]
        return self._scan(commits).filter(where).select(self.key)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(self._typed(df), self._number(version), _SNAPSHOT)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to a table without a key, and return the rows as stored."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        return self._scan(
            [self._commit_changes(self._typed(df), self._number(version))]
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, deleted: str | None = None
    ) -> DataFrame:
        """Upsert one row per key, and return those rows as stored.

        Where the boolean column named by ``deleted`` is true, the key is deleted instead.
        """
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        is_deleted = lit(False) if deleted is None else col(deleted)
        version = self._number(version)
        if not self._live_commits(before=version):
            return self._scan(
                [self._commit(self._typed(df.filter(~is_deleted)), version, _SNAPSHOT)]
            )
        meta_cols = [
            lit(version).cast("bigint").alias("_version"),
            is_deleted.alias("_deleted"),
        ]
        commit = self._commit_changes(self._typed(df, *meta_cols), version)
        return self._remaining(self._scan([commit], with_marks=True))

    def compact(self) -> None:
        """Compact the changes into a new snapshot, so readers do not have to merge them."""
        self.replace(self.read(), self.latest_version())

    def live_folders(self) -> list[str]:
        """Return the directories backing the current version. All others only hold history."""
        return [f"{self.path}/{commit.folder}" for commit in self._live_commits()]

    def _commits(self) -> list[_Commit]:
        """List one commit per version. A snapshot supersedes the changes it was compacted from."""
        commits = []
        for folder in (self.path / "_commits").names():
            version, kind, _ = folder.split("-")
            commits.append(_Commit(int(version), kind, folder))
        return list({commit.version: commit for commit in sorted(commits)}.values())

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        commits = [c for c in self._commits() if before is None or c.version < before]
        start = max(
            (i for i, c in enumerate(commits) if c.kind == _SNAPSHOT), default=0
        )
        return commits[start:]

    def _number(self, version: int | None) -> int:
        latest = self.latest_version()
        if version is None:
            return 0 if latest is None else latest + 1
        if latest is not None and version < latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot go back to {version}"
            )
        return version

    def _typed(self, df: DataFrame, *meta_cols: Column) -> DataFrame:
        if not meta_cols and df.schema.toNullable() == self.schema.toNullable():
            return df
        return df.select(
            *[df[f.name].cast(f.dataType) for f in self.schema], *meta_cols
        )

    def _scan(self, commits: list[_Commit], with_marks: bool = False) -> DataFrame:
        schema = StructType(list(self.schema))
        if with_marks:
            schema.add("_version", "long").add("_deleted", "boolean")
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select(schema.names) if self._partition_by else df

    def _remaining(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~col("_deleted")).select(self.schema.names)

    def _commit(self, df: DataFrame, version: int, kind: str) -> _Commit:
        folder = f"{version:09d}-{kind}-{uuid.uuid4().hex}"
        partition_by = self._partition_by if kind == _SNAPSHOT else []
        writer = df.write
        if self._sort_by:
            writer = df.orderBy(self._sort_by).write.options(**_SMALL_PAGE_OPTIONS)
        writer.parquet(
            f"{self.path}/{folder}",
            partitionBy=partition_by or None,
            compression=self._compression,
        )
        (self.path / f"_commits/{folder}").write_text("")
        return _Commit(version, kind, folder)

    def _commit_changes(self, df: DataFrame, version: int) -> _Commit:
        commit = self._commit(df, version, _CHANGES)
        base_commit, *change_commits = self._live_commits()
        if change_commits and len(change_commits) % self._compact_every == 0:
            # Let changes accumulate before compacting to bound write amplification.
            changed_bytes = sum(
                (self.path / change.folder).size() for change in change_commits
            )
            if (
                changed_bytes
                >= (self.path / base_commit.folder).size() * _COMPACTION_THRESHOLD
            ):
                self.compact()
        return commit
