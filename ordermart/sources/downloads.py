"""File discovery in download folders.

A file *matches* a keyword if its name contains both the keyword and ``.csv`` (case-sensitive, in
either order) and no segment of its path under the root starts with ``_`` or ``.``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart.errors import NoMatchingFilesError
from ordermart.functions.paths import (
    extract_directory,
    extract_file_name,
    relative_path,
)
from ordermart.functions.quoting import quote_literals
from ordermart.sources.filesystem import FileSystem, escape_glob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Downloads are laid out as <folder>/<shop>, occasionally with deeper subfolders.
_REPARTITION_LEVELS = 3


def build_file_filter_options(keywords: Sequence[str]) -> dict[str, str]:
    """Build reader options that restrict a scan to files matching any of the keywords."""
    globs = (
        f"*{keyword}*.csv*,*.csv*{keyword}*" for keyword in map(escape_glob, keywords)
    )
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "{" + ",".join(globs) + "}",
    }


def require_folder(spark: SparkSession, root: str) -> None:
    if not FileSystem(spark, root).exists(root):
        raise NoMatchingFilesError(f"There is no download folder {root}")


def is_visible(spark: SparkSession, root: str, uri: Column) -> Column:
    """Check that no path segment under ``root`` is hidden; Spark itself would read ``_a=b``."""
    depth = FileSystem(spark, root).depth(root)
    return ~uri.rlike(rf"^[^/]*+(//[^/]*+)?+(/[^/]++){{{depth},}}/[_.]")


def _with_folder_and_name(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {
            "source_dir": extract_directory("file_path"),
            "source_file": extract_file_name("file_path"),
        }
    )


def with_lineage(df: DataFrame, root: str) -> DataFrame:
    """Add ``file_path``, ``source_dir`` and ``source_file``, relative to ``root``, from ``uri``.

    Rows from hidden paths are dropped.
    """
    spark = df.sparkSession
    path = relative_path("uri", FileSystem(spark, root).depth(root))
    visible_df = df.filter(is_visible(spark, root, col("uri")))
    return _with_folder_and_name(visible_df.withColumn("file_path", path))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for every non-hidden file under ``root``.

    Empty files are included. Listing runs on executors using Arrow file systems. Folders are
    repartitioned after each of the first few levels; below those, each task recurses on its own.
    """
    uri = FileSystem(spark, root).arrow_uri(root)

    # Self-contained so that executors do not need this package installed.
    def list_folders(
        batches: Iterable[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        arrow_fs, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.drop_null()
            folders = (
                batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
            )
            while folders:
                folder = folders.pop()
                entries = arrow_fs.get_file_info(fs.FileSelector(f"{base}/{folder}"))
                visible = [
                    entry
                    for entry in entries
                    if not entry.base_name.startswith(("_", "."))
                ]
                sizes = {
                    folder + entry.base_name: entry.size
                    for entry in visible
                    if entry.is_file
                }
                subfolder_names = (
                    entry.base_name
                    for entry in visible
                    if entry.type == fs.FileType.Directory
                )
                subfolders = [f"{folder}{name}/" for name in subfolder_names]
                if recursive:
                    folders += subfolders
                else:
                    sizes.update(dict.fromkeys(subfolders))
                yield pa.record_batch(
                    [list(sizes), list(sizes.values())], schema=batch.schema
                )

    # A null size marks an entry as a folder.
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' file_path", "bigint(NULL) size_bytes"
    )
    for _ in range(_REPARTITION_LEVELS):
        entries_df = entries_df.mapInArrow(
            partial(list_folders, recursive=False), entries_df.schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries_df.mapInArrow(
        partial(list_folders, recursive=True), entries_df.schema
    )


def find_files(spark: SparkSession, root: str, keywords: Sequence[str]) -> DataFrame:
    """Return one row per file under ``root`` and matching ``keyword``, without opening any file.

    The other columns are ``file_path``, ``source_dir``, ``source_file`` and ``size_bytes``.
    """
    require_folder(spark, root)
    return (
        _with_folder_and_name(list_files(spark, root))
        .selectExpr(f"explode(array({quote_literals(keywords)})) AS keyword", "*")
        .filter("contains(source_file, keyword) AND contains(source_file, '.csv')")
    )


def watch_files(
    spark: SparkSession, root: str, keyword: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``uri`` of each matching file under ``root``. Files must arrive fully written."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        # By default Spark ignores files modified more than a week before the newest file.
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .options(**build_file_filter_options([keyword]))
        .load(escape_glob(root))
        .selectExpr("_metadata.file_path AS uri")
    )


def unpack_files(archive_df: DataFrame, root: str) -> None:
    """Restore a download folder from a table of ``file_path`` and ``file_bytes``.

    Executors write the files using Arrow file systems. Existing files are skipped, and path
    traversal outside ``root`` fails the job.
    """
    file_system = FileSystem(archive_df.sparkSession, root)
    file_system.make_folder(root)
    uri = file_system.arrow_uri(root)

    # Self-contained so that executors do not need this package installed.
    def write_files(rows: Iterator[tuple[str, bytes]]) -> None:
        import uuid

        from pyarrow import fs

        arrow_fs, base = fs.FileSystem.from_uri(uri)
        for path, content in rows:
            if ".." in path.split("/"):
                raise ValueError(f"The path {path!r} leads out of the download folder")
            if arrow_fs.get_file_info(f"{base}/{path}").is_file:
                continue
            folder = f"{base}/{path}".rpartition("/")[0]
            arrow_fs.create_dir(folder)
            # A failed or duplicate task attempt must not leave a partial file at the final path.
            temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            arrow_fs.move(temp_path, f"{base}/{path}")

    archive_df.select("file_path", "file_bytes").foreachPartition(write_files)
