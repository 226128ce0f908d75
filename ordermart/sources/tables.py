"""Output tables with atomic writes, so an interrupted job never exposes partial data.

Every write goes to a hidden folder and is committed as a numbered *batch* by a single rename.
Nothing is overwritten or deleted, so readers see only complete batches and earlier ones stay
readable. Writes with a label are idempotent: repeating a label is a no-op, so restarts are safe.

Requires a file system with atomic folder renames, and one writer per folder at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote, quote_identifiers
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.latest import latest_per_key
from ordermart.sources.filesystem import FileSystem, copy_files, escape_glob
from ordermart.workspace import new_folder

logger = logging.getLogger(__name__)

# Number of batches after which a table written by a stream is considered for compaction.
COMPACTION_THRESHOLD = 50

_BATCH_NAME_PATTERN = re.compile(r"batch-(\d+)-(full|more)-([\w.-]+)")


def compute_label(*parts: object) -> str:
    """Return a deterministic label by hashing ``parts``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def compute_content_label(df: DataFrame) -> str:
    """Return a fingerprint of the schema and rows, independent of row order and partitioning."""
    null_flags = ", ".join(f"{quote(name)} IS NULL" for name in df.columns)
    checksum = f"sum(CAST(xxhash64({quote_identifiers(df.columns)}, {null_flags}) AS DECIMAL(28, 0)))"
    return compute_label(df.dtypes, *df.selectExpr("count(*)", checksum).first())


class Store(Protocol):
    """Interface for the target table that a load appends to."""

    limits_text: bool

    def exists(self) -> bool: ...

    def has(self, label: str | None) -> bool: ...

    def append(self, df: DataFrame, label: str | None = None) -> object: ...

    def read(self) -> DataFrame: ...

    def last_row_id(self) -> int: ...


class Batch(NamedTuple):
    """A committed write. A ``full`` batch supersedes all earlier batches."""

    number: int
    full: bool
    label: str
    path: str


class BatchFolder:
    """A folder of batches with arbitrary content, such as a mart together with its reports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._fs = FileSystem(spark, self.path)

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        matches = map(
            _BATCH_NAME_PATTERN.fullmatch, self._fs.names(self.path, "batch-*")
        )
        return sorted(
            Batch(
                int(match[1]), match[2] == "full", match[3], f"{self.path}/{match[0]}"
            )
            for match in matches
            if match
        )

    def latest(self) -> Batch:
        batches = self.batches()
        if not batches:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return batches[-1]

    def find(self, label: str | None) -> Batch | None:
        return next((batch for batch in self.batches() if batch.label == label), None)

    def has(self, label: str | None) -> bool:
        return self.find(label) is not None

    def label_for(self, fingerprint: str) -> str:
        """Return the latest batch's label if it matches ``fingerprint``, otherwise a new label."""
        labels = [batch.label for batch in self.batches()]
        is_current = labels and labels[-1].rpartition("-")[0] == fingerprint
        return labels[-1] if is_current else f"{fingerprint}-{len(labels) + 1}"

    def size(self, batch: Batch) -> int:
        return self._fs.size(batch.path)

    def next_number(self) -> int:
        return max((batch.number for batch in self.batches()), default=0) + 1

    def publish(
        self,
        write_fn: Callable[[str], object],
        label: str | None = None,
        full: bool = True,
    ) -> Batch:
        """Run ``write_fn`` on a staging path and commit it as the next batch, unless ``label`` exists."""
        if label and (existing := self.find(label)):
            return existing
        number = self.next_number()
        label = label or uuid.uuid4().hex
        name = f"batch-{number:08d}-{'full' if full else 'more'}-{label}"
        if not _BATCH_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        write_fn(staging_path)
        self._fs.rename(staging_path, f"{self.path}/{name}")
        logger.info("Published %s/%s", self.path, name)
        return Batch(number, full, label, f"{self.path}/{name}")


class ParquetTable(BatchFolder):
    """A table of Parquet batches. Parquet files written by other tools are its initial data."""

    limits_text = False

    def exists(self) -> bool:
        return bool(self._fs.names(self.path, "[!_.]*"))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, creating the table if needed. Return the rows as written."""
        return self._write(df, label, full=False)

    def start_as_copy(
        self, source: ParquetTable, schema: str, label: str | None = None
    ) -> bool:
        """Initialize the table by copying the raw files of ``source``. Return True on success.

        The table must not exist yet, and the source must be unpartitioned, with files that exactly
        match the DDL ``schema``.
        """
        source_df = source.read()
        files = sorted(map(unquote, source_df.inputFiles()))
        if self.exists() or not files or any("=" in path for path in files):
            return False
        # Readers of the copy will infer its schema from the first file.
        first_file_df = self.spark.read.parquet(escape_glob(files[0]))
        if (
            not source_df.dtypes
            == first_file_df.dtypes
            == self.spark.createDataFrame([], schema).dtypes
        ):
            return False
        try:
            self.publish(partial(copy_files, self.spark, files), label, full=False)
        except OSError as error:
            logger.info("%s is not copied file by file: %s", source.path, error)
            return False
        return True

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents with ``df``. Return the rows as written."""
        if partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", *partition_by)
        return self._write(df, label, full=True, partition_by=partition_by)

    def read(self) -> DataFrame:
        live_batches = self.live_batches()
        if not live_batches:
            return self.spark.read.parquet(escape_glob(self.path))
        dfs = [self.read_batches(live_batches)]
        if not live_batches[0].full and (external_paths := self._other_paths()):
            dfs.append(
                self.spark.read.option("basePath", self.path).parquet(*external_paths)
            )
        return union_by_name(dfs)

    def read_batches(self, batches: Sequence[Batch]) -> DataFrame:
        return self.spark.read.parquet(*(escape_glob(batch.path) for batch in batches))

    def files_label(self) -> str:
        """Return a fingerprint of file names, sizes and modification times without opening files."""
        files = self.spark.read.load(
            escape_glob(self.path), "binaryFile", recursiveFileLookup=True
        )
        return compute_content_label(
            files.select("_metadata.file_name", "length", "modificationTime")
        )

    def last_row_id(self) -> int:
        """Return the maximum ``row_id``, or 0 if the table is empty or does not exist.

        IDs increase across batches, so only the latest non-empty batch is read.
        """
        for batch in reversed(self.live_batches()):
            if (max_row_id := _get_max_row_id(self.read_batches([batch]))) is not None:
                return max_row_id
        return (_get_max_row_id(self.read()) or 0) if self.exists() else 0

    def compact(self, min_batches: int = COMPACTION_THRESHOLD) -> None:
        """Compact the table into one batch if it has at least ``min_batches`` live batches."""
        if len(self.live_batches()) >= min_batches:
            self.replace(self.read())

    def live_batches(self) -> list[Batch]:
        """Return the batches of the current table version: the last full batch and all later ones."""
        batches = self.batches()
        start = max(
            (index for index, batch in enumerate(batches) if batch.full), default=0
        )
        return batches[start:]

    def _other_paths(self) -> list[str]:
        names = self._fs.names(self.path, "[!_.]*")
        return [
            escape_glob(f"{self.path}/{name}")
            for name in names
            if not _BATCH_NAME_PATTERN.match(name)
        ]

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        full: bool,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        batch = self.publish(df.write.partitionBy(*partition_by).parquet, label, full)
        written_df = self.spark.read.schema(df.schema).parquet(escape_glob(batch.path))
        return written_df.selectExpr(*map(quote, df.columns))


def _get_max_row_id(df: DataFrame) -> int | None:
    return df.agg(F.max("row_id")).first()[0]


class KeyedTable:
    """A merge-on-read table that upserts by key, at a cost proportional to the size of the change.

    Changes are appended to a log, and reads return the rows from each key's latest batch. A key may
    have multiple rows and may be null. With ``newest_by``, each key is instead deduplicated to the
    row with the greatest values in those columns across all batches. Files are sorted by
    ``sort_by``, so reads that filter on it skip most Parquet pages.

    The table is compacted every ``compact_after`` batches, but only if the changes are at least as
    large as the base batch. Compaction therefore rewrites at most twice the data written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        newest_by: Sequence[str] = (),
        sort_by: str | None = None,
    ):
        self.keys = list(keys)
        self._log = ParquetTable(spark, path)
        self._compact_after = compact_after
        self._newest_by = newest_by
        self._sort_by = sort_by

    def labels(self) -> list[str]:
        """Return the labels of all batches, oldest first."""
        return [batch.label for batch in self._log.batches()]

    def exists(self) -> bool:
        return self._log.exists()

    def has(self, label: str | None) -> bool:
        return self._log.has(label)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        also_clear: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with the same keys. Return the rows as written.

        Existing rows for the keys in ``also_clear`` are also deleted, even if no row replaces them.
        """
        if self._is_worth_compacting():
            self.compact()
        changes = df.selectExpr("*", "false AS _cleared")
        if also_clear is not None:
            tombstones = also_clear.selectExpr("*", "true AS _cleared")
            changes = union_by_name([changes, tombstones]).selectExpr(
                *map(quote, changes.columns)
            )
        return self._visible(self._log.append(self._numbered(changes), label))

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table contents with ``df``. Return the rows as written."""
        snapshot = self._numbered(df.selectExpr("*", "false AS _cleared"))
        return self._visible(self._log.replace(snapshot, label))

    def compact(self) -> None:
        """Compact all changes into one batch, so that reads need no join."""
        self.replace(self.read())

    def read(self, predicate: str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by the SQL ``predicate``.

        The predicate is pushed down to the changelog, so if it matches a row it must also match
        every change that replaces or deletes that row. Any predicate on the keys is safe.
        """
        live_batches = self._log.live_batches()
        changelog = self._log.read_batches(live_batches).filter(predicate)
        if len(live_batches) > 1 and self._newest_by:
            changelog = latest_per_key(
                changelog, self.keys, [*self._newest_by, "_batch"]
            )
        elif len(live_batches) > 1:
            # Aggregate only the keys changed since the base batch, not every key in the table.
            key_struct = f"struct({quote_identifiers(self.keys)})"
            changed_keys = (
                self._log.read_batches(live_batches[1:])
                .filter(predicate)
                .groupBy(expr(f"{key_struct} AS _changed_key"))
                .agg(expr("max(_batch) AS _changed_in"))
            )
            is_superseded = expr(
                f"{key_struct} <=> _changed_key AND _batch < _changed_in"
            )
            changelog = changelog.join(changed_keys, is_superseded, "left_anti")
        return self._visible(changelog)

    def _is_worth_compacting(self) -> bool:
        live_batches = self._log.live_batches()
        if not live_batches or len(live_batches) % self._compact_after:
            return False
        base_size, *delta_sizes = map(self._log.size, live_batches)
        return sum(delta_sizes) >= base_size

    def _numbered(self, changes: DataFrame) -> DataFrame:
        if self._sort_by:
            changes = changes.sortWithinPartitions(self._sort_by)
        return changes.selectExpr("*", f"{self._log.next_number()}L AS _batch")

    @staticmethod
    def _visible(changelog: DataFrame) -> DataFrame:
        return changelog.filter("NOT _cleared").drop("_cleared", "_batch")


def save_table(
    df: DataFrame, path: str | None, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` with ``df``, defaulting to a new shared folder with ``prefix``."""
    spark = df.sparkSession
    return ParquetTable(spark, path or new_folder(spark, prefix)).replace(
        df, None, partition_by
    )
