"""Folders on the cluster's shared file system.

Like Spark's streaming checkpoints, ``Folder.publish`` relies on atomic renames, as provided
by HDFS and by object stores with a hierarchical namespace.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidehouse.session import is_local


class _Hadoop:
    """Handles to the Hadoop FileSystem API, cached because resolving one takes more Py4J calls than using it."""

    def __init__(self, sc: SparkContext) -> None:
        fs_package = sc._jvm.org.apache.hadoop.fs
        self.path = fs_package.Path
        self.configuration = sc._jsc.hadoopConfiguration()
        self._paths_of = fs_package.FileUtil.stat2Paths
        self._as_sequence = sc._jvm.scala.Predef.genericWrapArray

    def names(self, statuses) -> list[str]:
        """Return the names in a ``FileStatus`` array, fetched as one string to avoid a JVM call per entry."""
        paths = self._as_sequence(self._paths_of(statuses)).mkString("\0")
        return [path.rpartition("/")[2] for path in paths.split("\0") if path]


_hadoop = lru_cache(maxsize=1)(_Hadoop)


@dataclass(frozen=True)
class Folder:
    """A path on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            _hadoop(self.spark.sparkContext).names(
                self._file_system.listStatus(self._hadoop_path)
            )
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def data_files(self) -> list[str]:
        """Return the entry names in this folder, excluding the hidden ones that Spark readers ignore."""
        return [name for name in self.children() if name[0] not in "._"]

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder."""
        self._file_system.createNewFile((self / name)._hadoop_path)

    def write_file(self, name: str, content: bytes) -> Folder:
        """Atomically write a small file to this folder and return its path."""
        temp_file = self / f".attempt-{uuid.uuid4().hex}"
        with closing(self._file_system.create(temp_file._hadoop_path)) as stream:
            stream.write(content)
        temp_file.rename(self / name)
        return self / name

    def read_file(self) -> bytes:
        """Read the contents of the small file at this path."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def date_files_by_name(self) -> None:
        """Set modification times to ascend in file name order, since a file stream reads the oldest files first."""
        fs = self._file_system
        now_ms = time.time_ns() // 1_000_000
        for age_ms, name in enumerate(reversed(self.children())):
            fs.setTimes((self / name)._hadoop_path, now_ms - age_ms, -1)

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> bool:
        """Atomically write the folder unless it already exists. Return whether this call wrote it.

        Rows are staged in a hidden sibling folder that is renamed on completion. An existing folder is
        therefore complete, and a restarted job skips it without recomputing the rows. This is safe only
        when the path identifies the data, as it does for a batch folder; otherwise use ``create``.
        """
        if self.exists():
            return False
        parent = Folder(self.spark, self._hadoop_path.getParent().toString() or ".")
        staging_dir = parent / f".attempt-{uuid.uuid4().hex}"
        rows.write.format(file_format).partitionBy(*partition_by).save(staging_dir.path)
        staging_dir.rename(self)
        return True

    def create(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Atomically write the folder, raising ``FileExistsError`` if it already exists."""
        if not self.publish(rows, partition_by, file_format):
            raise FileExistsError(f"{self.path} already exists")

    def rename(self, target: Folder) -> None:
        """Rename this folder or file to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read(
        self, schema: StructType | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read this folder. Passing a schema avoids an inference job and keeps string partition values as strings."""
        return self.spark.read.load(self.path, format=file_format, schema=schema)

    @cached_property
    def _hadoop_path(self):
        return _hadoop(self.spark.sparkContext).path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            _hadoop(self.spark.sparkContext).configuration
        )


class VersionedStore:
    """Tracks the versions of a dataset written by this run and retains only the latest ``kept``.

    This stops a long-running stream from filling the disk. Folders from earlier runs are never
    tracked, so they are never deleted.
    """

    def __init__(self, kept: int) -> None:
        self._kept = kept
        self._written: list[Folder] = []

    def add(self, folder: Folder) -> None:
        """Track a folder the caller has just written, deleting the oldest if the retention limit is exceeded."""
        self._written.append(folder)
        if len(self._written) > self._kept:
            expired = self._written.pop(0)
            expired._file_system.delete(expired._hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder below the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidehouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir) / f"tidehouse-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch folder and read them back, so they survive the loss of their source or an executor."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    return folder.read(rows.schema)
