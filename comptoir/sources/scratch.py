"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from comptoir.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Skip the checksum sidecar files Hadoop writes on mounted storage; Parquet has its own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_VERIFY_PAGES = {"parquet.page.verify-checksum.enabled": "true"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Make an empty folder under ``spark.checkpoint.dir``.

    It lasts until the innermost :func:`scope` ends, or else until the application does.
    """
    folder = f"{_shared_folder(spark)}/comptoir-{label}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, folder)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(cleanup)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the ``with`` block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, failing if the path already exists."""
    rows.write.options(**_NO_CHECKSUM_FILES).parquet(path)
    return (
        rows.sparkSession.read.options(**_VERIFY_PAGES)
        .schema(rows.schema)
        .parquet(path)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a cache, the result survives executor loss. Unlike an RDD checkpoint, it supports column
    pruning and gives the planner accurate size statistics.
    """
    return write_table(rows, f"{new_folder(rows.sparkSession, 'step')}/rows")


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
