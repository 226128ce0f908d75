"""File operations that PySpark does not expose, for any file system Spark can read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that Spark treats a path or name literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def _java_paths_to_strings(spark: SparkSession, java_array: Any) -> list[str]:
    """Convert a Java path array to strings, fetched in one Py4J call instead of two per element."""
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )
    joined = paths.mkString("\0")
    return joined.split("\0") if joined else []


def has_input_files(df: DataFrame) -> bool:
    """Return whether a scan has any input files, even empty ones, without fetching JVM paths."""
    return len(df._jdf.inputFiles()) > 0


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of ``path``."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def arrow_uri(self, path: str) -> str:
        """Return the URI that tasks use to access ``path`` through Arrow file systems."""
        return re.sub("^s3[an]:", "s3:", self.uri(path))

    def depth(self, path: str) -> int:
        """Return the number of segments in the fully qualified ``path``."""
        return self._fs.makeQualified(self._path(path)).depth()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``folder`` matching a glob; empty if the folder is missing."""
        statuses = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        if statuses is None:
            return []
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return sorted(
            path.rpartition("/")[2]
            for path in _java_paths_to_strings(self._spark, paths)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only for scratch folders created by the current run."""
        self._fs.delete(self._path(folder), True)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")


def copy_files(spark: SparkSession, files: Sequence[str], folder: str) -> None:
    """Copy files from one file system to a new ``folder``, prefixing each name with its index.

    Executors stream the files through Arrow file systems, so none is held in memory. Raises
    ``OSError`` if any copy fails, e.g. when a path is accessible only to Spark's readers.
    """
    source_fs = FileSystem(spark, files[0])
    target_fs = FileSystem(spark, folder)
    target_fs.make_folder(folder)
    folder_uri = target_fs.arrow_uri(folder)

    # Self-contained so that executors do not need this package installed.
    def copy_file(indexed_uri: tuple[int, str]) -> str:
        import uuid

        from pyarrow import ArrowException, fs

        index, uri = indexed_uri
        try:
            source_arrow_fs, path = fs.FileSystem.from_uri(uri)
            target_arrow_fs, base = fs.FileSystem.from_uri(folder_uri)
            # A failed or duplicate task attempt must not leave a partial file at the final path.
            temp_path = f"{base}/.unfinished-{uuid.uuid4().hex}"
            with (
                source_arrow_fs.open_input_stream(path, compression=None) as reader,
                target_arrow_fs.open_output_stream(
                    temp_path, compression=None
                ) as writer,
            ):
                while chunk := reader.read(2**22):
                    writer.write(chunk)
            target_arrow_fs.move(
                temp_path, f"{base}/{index:08d}-{path.rpartition('/')[2]}"
            )
        except (ArrowException, OSError) as error:
            return f"Could not copy {uri}: {error}"
        return ""

    sc = spark.sparkContext
    num_partitions = min(len(files), 4 * sc.defaultParallelism)
    uris_rdd = sc.parallelize(
        list(enumerate(map(source_fs.arrow_uri, files))), num_partitions
    )
    if error_message := uris_rdd.map(copy_file).max():
        raise OSError(error_message)
