"""Folder operations on any file system Spark supports: HDFS, an object store or local disk."""

from __future__ import annotations

import os
import tempfile
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

PathLike = str | os.PathLike


@dataclass(frozen=True)
class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that the sinks need."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``a=*/b=*``."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in self._sorted_matches(pattern)
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches the pattern, or ``None``."""
        matches = self._sorted_matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        target = self / name
        if target.exists():
            raise FileExistsError(target.path)
        temp_path = (self / f"_pending-{uuid4().hex}")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, target._hadoop_path):
            raise FileExistsError(target.path)

    def _sorted_matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(conf)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder that all executors can access, deleted on application exit."""
    folder = Folder(spark, _shared_root(spark)) / f"creditclose-{uuid4().hex}"
    folder._file_system.mkdirs(folder._hadoop_path)
    folder._file_system.deleteOnExit(folder._hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, output: PathLike | None) -> Folder:
    """Return the job's output folder, or a scratch folder for a trial run if none is given."""
    return (
        create_scratch_folder(spark)
        if output is None
        else Folder(spark, os.fspath(output))
    )


def _shared_root(spark: SparkSession) -> str:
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
    return tempfile.gettempdir()
