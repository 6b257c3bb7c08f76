"""Run Arrow functions on executors with bounded memory, and materialize intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comptoir.llm.arrays import Ragged, split_by_weight, lengths_to_offsets
from comptoir.session import shuffle_parallelism
from comptoir.sources.workers import (
    ARROW_BATCH_LIMIT,
    setting,
    ship_package,
    materialize_and_clean_shuffle,
)

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]
Key = TypeVar("Key")
Value = TypeVar("Value")

# Intermediate arrays are tens of times larger than their input batch.
BATCH_BYTES = 2**20
SUM_SLICES = 512
# Groups are only a few megabytes, too small to justify a task and an output file each.
GROUPS_PER_TASK = 8

_worker_cache: dict = {}


def resident(make: Callable[[Key], Value]) -> Callable[[Key], Value]:
    """Cache a function's latest result per worker until a task runs without ``keep_resident``."""

    @wraps(make)
    def get_or_create(key: Key) -> Value:
        if make not in _worker_cache or _worker_cache[make][0] != key:
            _worker_cache[make] = key, make(key)
        return _worker_cache[make][1]

    return get_or_create


def _clear_worker_cache() -> None:
    _worker_cache.clear()


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and any extra columns."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Rebalance and materialize a heavily filtered DataFrame to avoid writing small files."""
    return materialize_and_clean_shuffle(df.hint("rebalance"))


def _task_count(spark: SparkSession, n_groups: int) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        -(-n_groups // (GROUPS_PER_TASK * n_cores)) * n_cores,
        shuffle_parallelism(spark),
    )


def balanced_group_count(spark: SparkSession, min_groups: int) -> int:
    """Round ``min_groups`` up to cover every core and divide evenly among shuffle tasks."""
    n_groups = max(min_groups, spark.sparkContext.defaultParallelism)
    return n_groups + -n_groups % _task_count(spark, n_groups)


def group_round_robin(df: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Group by a zero-based ``int`` id, partitioning ``n_groups`` similar-sized groups round-robin.

    Hash partitioning a few large groups would skew some tasks to several times their share.
    """
    return df.repartitionById(_task_count(df.sparkSession, n_groups), column).groupBy(
        column
    )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return sum(_row_bytes(field) for field in column.flatten())
    if pa.types.is_list(column.type):
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return np.diff(lengths_to_offsets(_row_bytes(column.flatten()))[offsets])
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    return Ragged.from_bytes(column).lengths + 8


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    keep_resident: bool = False,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of about ``batch_bytes``; ``func`` yields column lists."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in split_by_weight(
                sum(map(_row_bytes, batch.columns)), batch_bytes
            ):
                yield batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Batches:
        if not keep_resident:
            _clear_worker_cache()
        for columns in func(split_batches(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    keep_resident: bool = False,
) -> DataFrame:
    """Run :func:`map_partitions` with a function that maps each batch to one list of columns."""
    return map_partitions(df, partial(map, func), schema, batch_bytes, keep_resident)


def sum_arrays(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Return the float32 sum of fixed-shape arrays accumulated by ``add_batch(total, batch)``.

    Each task computes one partial sum. These are merged slice by slice on the executors, so the
    driver collects a single array regardless of the number of tasks.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(total, batch)
        if total.any():
            bounds = np.linspace(0, total.size, SUM_SLICES + 1).astype(np.int64)
            nonempty_slices = np.flatnonzero(np.diff(bounds))
            for slices in np.array_split(nonempty_slices, 16):
                yield bounds[slices], Ragged(total.ravel(), bounds).take(
                    slices
                ).to_bytes()

    def merge(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            parts = Ragged.from_bytes(batch["part"], dtype)
            for start, part in zip(batch["start"].to_pylist(), parts):
                sums[start] = sums.get(start, 0) + part.astype(np.float64)
        yield list(sums), [part.astype(np.float32).tobytes() for part in sums.values()]

    schema = "start long, part binary"
    merged = map_partitions(
        map_partitions(df, sum_partition, schema).repartition("start"), merge, schema
    )
    result = np.zeros(shape, np.float32)
    with setting(df.sparkSession, *ARROW_BATCH_LIMIT):
        parts = merged.collect()
    for start, part in parts:
        result.ravel()[start : start + len(part) // 4] = np.frombuffer(part, np.float32)
    return result
