"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from counterweight.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_owned_folders: dict[str, tuple] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured, except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write."
        )
    return _create_local_folder()


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="counterweight-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return files.join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. The table is kept until ``release_scratch`` is called.

    This truncates the lineage like a checkpoint, while still allowing column pruning and predicate pushdown.
    The ``partition_by`` column, if any, moves to the end of the schema.
    """
    return _write_scratch(
        rows, partition_by, new_scratch_path(rows.sparkSession, "scratch")
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the ``with`` block exits."""
    folder = new_scratch_path(rows.sparkSession, "scratch")
    try:
        yield _write_scratch(rows, partition_by, folder)
    finally:
        _release(folder)


@atexit.register
def release_scratch() -> None:
    """Delete all scratch tables created by this process, invalidating any DataFrames that read from them."""
    for folder in list(_owned_folders):
        _release(folder)


def _write_scratch(rows: DataFrame, partition_by: str | None, folder: str) -> DataFrame:
    spark = rows.sparkSession
    _owned_folders[folder] = files.resolve_hadoop_path(spark, folder)
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        folder, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(folder)


def _release(folder: str) -> None:
    """Delete a scratch folder on a best-effort basis. It is left behind if the JVM has already shut down at exit."""
    with suppress(KeyError, Py4JError, ConnectionError):
        fs, hadoop_path = _owned_folders.pop(folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for an iterative fit and unpersist on exit. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
