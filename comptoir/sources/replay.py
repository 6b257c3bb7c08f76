"""Replay stored events as streams in arrival order, for backfills.

Jobs that close windows as time advances need chronological input, but the files of a stored table
have no guaranteed order.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.times import EPOCH, timestamp_ntz_literal, seconds_between
from comptoir.operators.columns import with_column_barrier
from comptoir.operators.combine import union_all
from comptoir.sources import files

SLICE_ROWS_PER_CORE = 5_000_000
MIN_SLICES = 2


def _write_slices(tables: Sequence[DataFrame], folder: str, slices: int | None) -> None:
    """Write each table to ``<folder>/<index>/slice=N``, partitioned by arrival time quantile."""
    spark = tables[0].sparkSession
    arrival = seconds_between(timestamp_ntz_literal(EPOCH), "received_at")
    arrivals = union_all(table.select(arrival.alias("arrival")) for table in tables)
    files.make_folder(spark, folder)
    if slices is None:
        rows_per_slice = SLICE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        slices = max(MIN_SLICES, math.ceil(arrivals.count() / rows_per_slice))
    probs = [i / slices for i in range(1, slices + 1)]
    bounds = F.lit(arrivals.approxQuantile("arrival", probs, 0.01 / slices)).cast(
        "array<double>"
    )
    for index, table in enumerate(tables):
        df = with_column_barrier(table, "slice", arrival)
        sliced_df = df.withColumn(
            "slice", F.size(F.filter(bounds, lambda x: x < F.col("slice")))
        )
        sliced_df.write.partitionBy("slice").parquet(f"{folder}/{index}")


def replay(
    tables: Sequence[DataFrame], folder: str, slices: int | None = None
) -> Iterator[list[DataFrame]]:
    """Replay tables in consecutive ``received_at`` slices, yielding their streams after each.

    The streaming job should process all available data at each step, so that no micro-batch holds
    more than one slice of a table. By default, slices are sized to the cluster, which bounds the
    job's state. No rows are modified, added or dropped.

    Slices are computed once and persisted in ``folder``, so an interrupted replay can resume.
    """
    spark = tables[0].sparkSession
    pending = f"{folder}/waiting"
    if not files.exists(spark, pending):
        staging = f"{folder}/_drafts/{uuid.uuid4().hex}"
        _write_slices(tables, staging, slices)
        files.move(spark, staging, pending)

    streams, moves_by_slice = [], defaultdict(list)
    for index, table in enumerate(tables):
        source = f"{pending}/{index}"
        target = f"{folder}/released/{index}"
        files.make_folder(spark, target)
        streams.append(spark.readStream.schema(table.schema).parquet(f"{target}/*"))
        for value in files.partition_values(spark, source, "slice"):
            moves_by_slice[int(value)].append(
                (f"{source}/slice={value}", f"{target}/{value}")
            )

    # If no slices are pending, still yield once so that an interrupted batch can complete.
    for moves in [moves_by_slice[slice_id] for slice_id in sorted(moves_by_slice)] or [
        []
    ]:
        for source, target in moves:
            files.move(spark, source, target)
        yield streams
