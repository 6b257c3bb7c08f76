"""Helpers for jobs that use Python workers: ship code to executors, limit memory and disk use."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import comptoir
from comptoir.sources import files
from comptoir.sources.scratch import materialize, new_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM holds several off-heap copies of each batch it sends to Python.
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    if spark.sparkContext in _shipped_to:
        return
    root = Path(comptoir.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    # Executors that start later need the archive too, so it must outlive any scratch scope.
    path = f"{Context().run(new_folder, spark, 'code')}/comptoir-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(spark.sparkContext)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size and enable shuffle file cleanup within a ``with`` block."""
    with setting(spark, SHUFFLE_CLEANUP, "true"), setting(spark, *ARROW_BATCH_LIMIT):
        yield


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch space and delete its shuffle files right away."""
    with lean_jobs(df.sparkSession):
        return materialize(df)
