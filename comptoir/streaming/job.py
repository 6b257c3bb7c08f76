"""Shared base for streaming jobs: output location, query startup and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.functions.times import format_duration, interval_literal, to_instant
from comptoir.session import is_local_mode
from comptoir.sources import files, scratch
from comptoir.sources.outputs import VersionedTable
from comptoir.sources.replay import replay

# Allowed lateness for jobs that depend on event order.
LATENESS = timedelta(minutes=10)

# Table version reserved for the final flush at end of input. It sorts after every batch ID.
FINAL_VERSION = 2**63 - 1

# Defaults for settings the session leaves unset. RocksDB keeps state off-heap, and merging session
# windows before the shuffle reduces a hot key's events to a few sessions per task.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def is_on_time(event_time: str) -> Column:
    """Return whether an event was received between its event time and ``LATENESS`` after it.

    Lateness is based on the row's two timestamps rather than the watermark, so results do not
    depend on micro-batch boundaries. Watermarks are only used to evict state.
    """
    event_ts = F.col(event_time)
    return F.col("received_at").between(event_ts, event_ts + interval_literal(LATENESS))


def with_event_watermark(
    events: DataFrame, time: Column | str, delay: timedelta = LATENESS
) -> DataFrame:
    """Add the event time as ``instant`` and set a watermark on it.

    The watermark delay includes an extra second to accept events exactly ``delay`` late.
    """
    timestamped_df = events.withColumn("instant", to_instant(time))
    return timestamped_df.withWatermark(
        "instant", format_duration(delay + timedelta(seconds=1))
    )


def commit_batch(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Idempotently commit a stateful query's micro-batch, using its ID as the table version."""
    if not table.commit(rows, batch_id):
        # A replayed batch is not rewritten, but must still be evaluated to update the state store.
        rows.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables under ``folder``.

    Restarting with the same ``checkpoint`` resumes the job and produces the same tables as an
    uninterrupted run. If ``every`` sets a trigger interval, such as ``"30 seconds"``, the job runs
    until stopped; otherwise it processes the available input and terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checkpoint: str | None = None,
        every: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.checkpoint = checkpoint or f"{folder}/_checkpoint"
        self.every = every
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job on its input streams."""

    def finish(self) -> None:
        """Flush results still waiting for later events. Call after a successful run."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Run the job until it terminates and return its result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def backfill(self, *tables: DataFrame, slices: int | None = None) -> DataFrame:
        """Replay stored events in arrival order, finalize the job and return its result.

        A single query processes all slices back to back, so its state stays loaded between them.
        An interrupted backfill resumes with the events that were stored at the first call.
        """
        with ExitStack() as stack:
            query = None
            for streams in replay(tables, f"{self.folder}/replay", slices):
                query = query or stack.enter_context(self._without_pause(streams))
                query.processAllAvailable()
                if not query.isActive:
                    raise RuntimeError(
                        f"the backfill in {self.folder} was stopped before its end"
                    )
        self.finish()
        return self.read()

    @contextmanager
    def _without_pause(self, streams: list[DataFrame]) -> Iterator[StreamingQuery]:
        """Run the job with a zero trigger interval for the duration of a ``with`` block."""
        original_trigger, self._trigger = self._trigger, {"processingTime": "0 seconds"}
        try:
            query = self.start(*streams)
        finally:
            self._trigger = original_trigger
        try:
            yield query
        finally:
            query.stop()

    def _require_resumable(self, table: VersionedTable) -> None:
        """Raise if the job is finalized or its batch IDs would collide with existing versions."""
        if table.has_version(FINAL_VERSION):
            raise RuntimeError(
                f"the job in {self.folder} has been finished and cannot resume"
            )
        if not files.exists(self.spark, self.checkpoint) and table.versions():
            raise RuntimeError(
                f"{table.path} has another checkpoint than {self.checkpoint}"
            )

    def _default_settings(self) -> dict[str, str]:
        settings = dict(STATE_SETTINGS)
        if not self.every:
            # An availableNow run saves a micro-batch by deferring state eviction to the next run.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and Spark's default is sized for a cluster.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        return settings

    def _start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        conf = stream.sparkSession.conf
        defaults = self._default_settings().items()
        missing_settings = {
            name: value for name, value in defaults if conf.get(name, None) is None
        }
        for name, value in missing_settings.items():
            conf.set(name, value)
        try:
            writer = stream.writeStream.outputMode(mode).trigger(**self._trigger)
            # Free each micro-batch's scratch space when the batch ends.
            writer = writer.foreachBatch(scratch.scope()(write_batch))
            return writer.option("checkpointLocation", self.checkpoint).start()
        finally:
            # Safe to unset: the query has its own copy of the session config.
            for name in missing_settings:
                conf.unset(name)
