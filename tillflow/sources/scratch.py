"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.filesystem import (
    check_safe_to_overwrite,
    create_temporary_folder,
    temporary_folder,
)
from tillflow.sources.settings import is_local_mode

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Without that setting, a session on one machine uses the machine's temporary folder. On a cluster
    that folder would differ from node to node, so there the setting is required.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can read and write."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch folder in shared storage, deleted when its ``scratch_scope`` or the application exits."""
    path = _new_scratch_path(spark, label)
    if _current_scope.get() is None:
        create_temporary_folder(spark, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the context. Write results elsewhere first."""
    path = _new_scratch_path(spark, "scope")
    with temporary_folder(spark, path):
        token = _current_scope.set(path)
        try:
            yield
        finally:
            _current_scope.reset(token)


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_current_scope.get() or get_shared_folder(spark)}/tillflow-{label}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner an accurate size for choosing a join strategy.
    """
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a load or micro-batch for reuse across actions, and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
