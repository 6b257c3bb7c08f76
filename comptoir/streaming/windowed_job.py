"""Streaming jobs that apply batch operators to closed event-time windows.

Spark cannot rank or sort the rows of a streaming aggregate, and keyed state would send all events
for a customer or shelf to one task. Instead, a windowed aggregate buffers rows in the state store
until the watermark passes, and the batch operators, which split hot keys, process the emitted rows.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.functions.times import from_instant, interval_literal
from comptoir.operators.combine import union_all
from comptoir.sources import files, scratch
from comptoir.sources.outputs import VersionedTable
from comptoir.streaming.bundles import bundles_by_window, unbundle_events
from comptoir.streaming.job import FINAL_VERSION, StreamJob


class WindowedJob(StreamJob):
    """A job that writes each result once, as soon as no future event can change it."""

    RESULT_SCHEMA: str

    @abstractmethod
    def windows(self, *streams: DataFrame) -> DataFrame:
        """Return a streaming aggregate grouped by ``window``.

        Aggregate column names must match the names of Spark's aggregation buffers.
        """

    @abstractmethod
    def write_closed(self, windows: DataFrame, version: int) -> None:
        """Commit the results of closed windows. Must be idempotent for a given ``version``."""

    @property
    def table(self) -> VersionedTable:
        """The versioned table that stores the job's results."""
        return VersionedTable(self.spark, f"{self.folder}/results", self.RESULT_SCHEMA)

    def start(self, *streams: DataFrame) -> StreamingQuery:
        self._require_resumable(self.table)
        return self._start(self.windows(*streams), self._write)

    def finish(self) -> None:
        """Flush the open windows remaining in the state store."""
        if files.exists(self.spark, f"{self.checkpoint}/state"):
            state_df = self.spark.read.format("statestore").load(self.checkpoint)
            with scratch.scope():
                self._write(state_df.select("key.*", "value.*"), FINAL_VERSION)

    def read(self) -> DataFrame:
        return self.table.read()

    def _write(self, windows: DataFrame, version: int) -> None:
        closed_windows, metrics = scratch.materialize_with_metrics(
            windows, size=F.count("*")
        )
        if metrics["size"] or version == FINAL_VERSION:
            self.write_closed(closed_windows, version)

    def _default_settings(self) -> dict[str, str]:
        # Windows closed by one batch are only emitted by the next, so run it even without input.
        overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
        return super()._default_settings() | overrides


class OrderedJob(WindowedJob):
    """A job that evaluates each event with those from ``LOOK_BACK`` before to ``LOOK_AHEAD`` after.

    Each window covers one ``STEP`` plus the look-back and look-ahead. Event bundles are state
    keys, so each bundle is written once per window, however long it stays buffered.
    """

    STEP: timedelta
    LOOK_BACK = LOOK_AHEAD = timedelta(0)

    @abstractmethod
    def events(self, *streams: DataFrame) -> list[DataFrame]:
        """Return each feed's events with ``event_time`` and only the required columns."""

    def matters(self) -> Column:
        """Return a predicate for events to retain. Others only advance their feed's watermark."""
        return F.lit(True)

    def needed(self, events: DataFrame) -> DataFrame:
        """Prune each closed ``window``, retaining at least the events its results depend on."""
        return events

    @abstractmethod
    def write_results(self, events: DataFrame, version: int) -> None:
        """Commit results for the deduplicated events flagged ``due``; the rest provide context."""

    def windows(self, *streams: DataFrame) -> DataFrame:
        feeds = self.events(*streams)
        columns = union_all(feeds).columns

        def with_bundling_columns(feed: DataFrame) -> DataFrame:
            missing_columns = {
                name: F.lit(None) for name in columns if name not in feed.columns
            }
            bundling_columns = {"_time": F.col("event_time"), "_kept": self.matters()}
            return (
                feed.withColumns(missing_columns)
                .withColumns(bundling_columns)
                .drop(*missing_columns)
            )

        window_duration = self.LOOK_BACK + self.STEP + self.LOOK_AHEAD
        return bundles_by_window(
            [with_bundling_columns(feed) for feed in feeds], window_duration, self.STEP
        )

    def write_closed(self, windows: DataFrame, version: int) -> None:
        event_time = F.col("event_time")
        step_start = from_instant("window.start") + interval_literal(self.LOOK_BACK)
        is_due = (event_time >= step_start) & (
            event_time < step_start + interval_literal(self.STEP)
        )
        required_events = self.needed(
            unbundle_events(windows).withColumn("due", is_due)
        )
        grouped_events = required_events.groupBy(
            windows.drop("window", "count").columns
        )
        self.write_results(
            scratch.materialize(grouped_events.agg(F.bool_or("due").alias("due"))),
            version,
        )
