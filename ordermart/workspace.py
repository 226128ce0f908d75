"""Store intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

Data needed by later steps is never stored only on an executor, so jobs tolerate executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import SetupError
from ordermart.session import is_local
from ordermart.sources.filesystem import FileSystem, escape_glob

# Folders created by ``stage`` inside the innermost ``scratch`` block.
_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder. If it is unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not is_local(spark):
            raise SetupError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="ordermart-")
    root = root.rstrip("/")
    # SparkContext reads the setting only at startup, and its checkpoint dir may have changed since.
    if checkpoint_dir is None or urlparse(root).path not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for reuse, preserving its partitions and their row order."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Unlike a checkpoint, this gives the planner accurate size statistics and allows column pruning.
    Loops use it because size estimates multiply with every join. ``spark`` is the session used to
    read the result; a micro-batch's own session may have adaptive query execution disabled.
    """
    spark = spark or df.sparkSession
    return _materialize(df, spark, _new_stage_folder(spark))


def _new_stage_folder(spark: SparkSession) -> str:
    path = new_folder(spark, "stage")
    _staged_folders.get([]).append(path)
    return path


def _materialize(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the ``with`` block on exit; it must not be read afterwards."""
    folders: list[str] = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove(folder)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and delete its staged intermediates."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = df.sparkSession
        path = _new_stage_folder(spark)
        with scratch(spark):
            return _materialize(operator(df, *args, **kwargs), spark, path)

    return wrapper
