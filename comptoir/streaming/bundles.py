"""Holding the events of open windows in bundles, since the state store's cost is paid by the row.

A bundle is one row with an array for each column. It has a bounded number of events, which one task
has read and which lie in the same windows. It is never added to, so it is written only once.
"""

import math
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.times import format_duration
from comptoir.operators.combine import union_all
from comptoir.sources.workers import ship_package
from comptoir.streaming.job import with_event_watermark

# These only divide the work. Results do not depend on them.
EVENTS_PER_BUNDLE = 256
EVENTS_PER_CHUNK = 2**19


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) >= EVENTS_PER_CHUNK:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _bundle_events(
    period_micros: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bundle the events to be kept by period. An empty bundle tells the latest time of them all."""
    for events in _coalesce_batches(batches):
        kept = events.filter(events["_kept"])
        kept = kept.take(
            np.argsort(kept["_time"].to_numpy().astype(np.int64), kind="stable")
        )
        times = kept["_time"].to_numpy()
        period = times.astype(np.int64) // period_micros
        place = np.arange(len(kept)) - np.searchsorted(period, period)
        bounds = np.append(
            np.flatnonzero(place % EVENTS_PER_BUNDLE == 0), [len(kept)] * 2
        )
        latest = np.append(times[bounds[1:-1] - 1], events["_time"].to_numpy().max())
        bundles = {
            name: pa.ListArray.from_arrays(
                bounds.astype(np.int32), kept[name].combine_chunks()
            )
            for name in kept.drop_columns(["_time", "_kept"]).column_names
        }
        yield pa.record_batch(bundles | {"_time": latest, "_kept": np.diff(bounds) > 0})


def bundles_by_window(
    feeds: list[DataFrame], length: timedelta, step: timedelta
) -> DataFrame:
    """A streaming ``count`` of bundles by sliding ``window``, with a watermark for each feed.

    Events have their event time in ``_time``. Those that are not ``_kept`` only move the watermark.
    """
    ship_package(feeds[0].sparkSession)
    period_micros = math.gcd(
        *(span // timedelta(microseconds=1) for span in (length, step))
    )

    def bundled(feed: DataFrame) -> DataFrame:
        lists = (
            F.array(name).alias(name) for name in feed.drop("_time", "_kept").columns
        )
        schema = feed.select(*lists, "_time", "_kept").schema.toNullable()
        return with_event_watermark(
            feed.mapInArrow(partial(_bundle_events, period_micros), schema), "_time"
        )

    bundles = union_all(map(bundled, feeds))
    # A filter that does not name the event time would be moved below the watermark.
    kept = bundles.where(F.when(F.col("_kept"), F.col("instant")).isNotNull())
    window = F.window("instant", format_duration(length), format_duration(step))
    return kept.groupBy(window, *kept.drop("instant", "_time", "_kept").columns).count()


def unbundle_events(windows: DataFrame) -> DataFrame:
    """The events of each ``window``. A row stands for ``count`` equal events, and may repeat."""
    names = windows.drop("window", "count").columns
    lists = (F.coalesce(name, F.array()) for name in names)
    events = windows.select("window", "count", F.inline(F.arrays_zip(*lists)))
    return events.toDF("window", "count", *names)
