"""Path operations on the cluster's file system (HDFS, an object store or local disk)."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from tillroll.cluster.concurrency import run_concurrently


class ClusterPath:
    """A minimal ``pathlib``-style wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_dir(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is not a directory."""
        if not self.is_dir():
            return []
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of thousands.
        entries = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        with contextlib.closing(self._fs.create(self._path)) as stream:
            stream.write(content)

    def move_to(self, target: ClusterPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def rename_parts(self, old_suffix: str, new_suffix: str) -> None:
        """Change the suffix of the part files in this directory, renaming them concurrently."""

        def rename(name: str) -> None:
            (self / name).move_to(self / f"{name.removesuffix(old_suffix)}{new_suffix}")

        run_concurrently(
            self.spark, rename, [n for n in self.names() if n.endswith(old_suffix)]
        )

    def new_folder_until_exit(self, prefix: str) -> ClusterPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        directory = self._new_folder(prefix)
        self._fs.deleteOnExit(directory._path)
        return directory

    @contextlib.contextmanager
    def new_folder_for_now(self, prefix: str) -> Iterator[ClusterPath]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        directory = self._new_folder(prefix)
        try:
            yield directory
        finally:
            self._fs.delete(directory._path, True)

    def _new_folder(self, prefix: str) -> ClusterPath:
        directory = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(directory._path)
        return directory

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
