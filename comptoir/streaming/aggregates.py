"""Streaming aggregations backed by Spark's state store.

Partial aggregation runs before the shuffle, so a hot key or a busy hour reaches the state store as
one row per task. In update mode each micro-batch emits the changed rows, which are upserted, so
the output tables are always current, including open windows.
"""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.domain.events import (
    filter_not_null,
    filter_valid_head_counts,
    filter_valid_stock_readings,
)
from comptoir.domain.values import SHELF_KEY
from comptoir.functions.amounts import amount_or_zero, sum_amount, sum_count
from comptoir.functions.times import (
    format_duration,
    from_instant,
    hour_of,
    interval_literal,
)
from comptoir.operators.ranking import latest_per_key
from comptoir.operators.skew import skew_join
from comptoir.sources.outputs import KeyedTable, VersionedTable
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import read_table, read_tables, stream_table
from comptoir.streaming.job import (
    FINAL_VERSION,
    LATENESS,
    StreamJob,
    commit_batch,
    is_on_time,
    with_event_watermark,
)

log = logging.getLogger(__name__)

HOUR = timedelta(hours=1)
VISIT_GAP = timedelta(minutes=30)


def _arrived_within_event_hour(time_column: str) -> Column:
    """Check that an event arrived between its event time and its hour's end plus ``LATENESS``."""
    received_at = F.col("received_at")
    cutoff = hour_of(time_column) + interval_literal(HOUR + LATENESS)
    return (received_at >= F.col(time_column)) & (received_at < cutoff)


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", from_instant("window.start")).drop("window")


class UpsertJob(StreamJob):
    """Base class for jobs that upsert their results into a single keyed table."""

    SCHEMA: str
    KEY: tuple[str, ...]

    @property
    def table(self) -> KeyedTable:
        """The target table for upserts."""
        return KeyedTable(self.spark, f"{self.folder}/results", self.SCHEMA, self.KEY)

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates: DataFrame) -> StreamingQuery:
        self._require_resumable(self.table)
        return self._start(updates, partial(commit_batch, self.table), mode="update")


class SalesRate(UpsertJob):
    """Aggregate sales and revenue per clock hour. Dropped sales are counted by arrival hour."""

    SCHEMA = "window_start timestamp_ntz, sales bigint, revenue decimal(38,2), dropped bigint"
    KEY = ("window_start",)

    def start(self, sales: DataFrame) -> StreamingQuery:
        is_counted = F.col("counted")
        flagged = sales.withColumn(
            "counted", _arrived_within_event_hour("date_achat").eqNullSafe(True)
        )
        window_time = F.when(is_counted, F.col("date_achat")).otherwise(
            F.col("received_at")
        )
        hourly_sales = (
            with_event_watermark(flagged, window_time, LATENESS)
            .groupBy(F.window("instant", format_duration(HOUR)))
            .agg(
                F.count_if(is_counted).alias("sales"),
                sum_amount(F.when(is_counted, F.col("montant_total"))).alias("revenue"),
                F.count_if(~is_counted).alias("dropped"),
            )
        )
        return self._upsert(_with_window_start(hourly_sales))

    def dropped(self) -> int:
        """Return the number of late, early or undated sales dropped across all runs of the job."""
        return self.table.read().agg(sum_count("dropped")).first()[0]

    def finish(self) -> None:
        if dropped := self.dropped():
            log.warning(
                "%d late, early or undated sales were left out of the hourly rate",
                dropped,
            )

    def read(self) -> DataFrame:
        hourly_sales = self.table.read().where(F.col("sales") > 0).drop("dropped")
        return hourly_sales.withColumn(
            "sales_per_second", F.col("sales") / HOUR.total_seconds()
        )


class LatestStock(UpsertJob):
    """Track the latest reading per shelf by event time.

    State is bounded by the number of shelves, so arbitrarily late readings are accepted.
    """

    SCHEMA = """
        magasin_id bigint, produit_id bigint, niveau_stock int, event_time timestamp_ntz,
        capteur_id bigint, reading_id bigint"""
    KEY = SHELF_KEY

    def start(self, readings: DataFrame) -> StreamingQuery:
        valid_readings = filter_valid_stock_readings(readings).select(
            *self.table.columns
        )
        return self._upsert(
            latest_per_key(valid_readings, SHELF_KEY, ["event_time", "reading_id"])
        )


class StoreFootfall(UpsertJob):
    """Count deduplicated readings and total and peak head count per store and clock hour."""

    SCHEMA = """
        magasin_id bigint, window_start timestamp_ntz, readings bigint, head_count bigint,
        peak_heads int"""
    KEY = ("magasin_id", "window_start")

    def __init__(self, spark: SparkSession, folder: str, cameras: DataFrame, **options):
        super().__init__(spark, folder, **options)
        self.cameras = filter_not_null(cameras, "magasin_id")

    def start(self, readings: DataFrame) -> StreamingQuery:
        on_time = filter_valid_head_counts(readings).where(
            _arrived_within_event_hour("event_time")
        )
        # Streaming deduplication has no map-side step. Deduplicating per input partition first
        # keeps a heavily duplicated reading from overloading a single task.
        deduplicated = (
            with_event_watermark(on_time, "event_time", HOUR + LATENESS)
            .withColumn("lane", F.spark_partition_id())
            .dropDuplicates(["reading_id", "instant", "lane"])
            .dropDuplicates(["reading_id", "instant"])
        )
        hourly_footfall = (
            skew_join(
                deduplicated,
                self.cameras,
                "camera_id",
                spread_by="reading_id",
                how="inner",
            )
            .groupBy("magasin_id", F.window("instant", format_duration(HOUR)))
            .agg(
                F.count("*").alias("readings"),
                F.sum("nombre_clients").alias("head_count"),
                F.max("nombre_clients").alias("peak_heads"),
            )
        )
        return self._upsert(_with_window_start(hourly_footfall))


class CustomerVisits(StreamJob):
    """Sessionize sales into visits per customer and store.

    A visit closes after a gap longer than ``VISIT_GAP`` and is written once it has closed.
    """

    SCHEMA = """
        client_id bigint, magasin_id bigint, first_sale timestamp_ntz, last_sale timestamp_ntz,
        sales bigint, spend decimal(38,2)"""

    @property
    def table(self) -> VersionedTable:
        """The output table of completed visits."""
        return VersionedTable(self.spark, f"{self.folder}/results", self.SCHEMA)

    def start(self, sales: DataFrame) -> StreamingQuery:
        self._require_resumable(self.table)
        on_time = filter_not_null(sales, "client_id", "magasin_id").where(
            is_on_time("date_achat")
        )
        session_window = F.session_window("instant", format_duration(VISIT_GAP))
        sessions = (
            with_event_watermark(on_time, "date_achat", LATENESS)
            .groupBy("client_id", "magasin_id", session_window)
            .agg(F.count("*").alias("count"), F.sum("montant_total").alias("sum"))
        )
        return self._start(self._visits(sessions), partial(commit_batch, self.table))

    @staticmethod
    def _visits(sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "client_id",
            "magasin_id",
            from_instant("session_window.start").alias("first_sale"),
            (from_instant("session_window.end") - interval_literal(VISIT_GAP)).alias(
                "last_sale"
            ),
            F.col("count").alias("sales"),
            amount_or_zero("sum").alias("spend"),
        )

    def finish(self) -> None:
        """Flush the sessions still open in the state store to the output table."""
        if self.table.versions():
            state = self.spark.read.format("statestore").load(self.checkpoint)
            self.table.commit(self._visits(state.select("value.*")), FINAL_VERSION)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_sales_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sales count, revenue and rate from the sales stream, dropping late events."""
    sales = read_table(spark, data_dir, "vente").select(
        "date_achat", "montant_total", "received_at"
    )
    return SalesRate(spark, new_folder(spark, "sales-rate")).backfill(sales)


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest stock level per store and product, by event time, from streamed readings."""
    job = LatestStock(spark, new_folder(spark, "latest-stock"))
    return job.catch_up(stream_table(spark, data_dir, "releve_stock"))


def stream_store_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and total and peak head count per store and hour from the camera stream."""
    readings, cameras = read_tables(spark, data_dir, "frequentation", "camera")
    return StoreFootfall(spark, new_folder(spark, "footfall"), cameras).backfill(
        readings
    )


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the sales stream into visits per customer and store."""
    sales = read_table(spark, data_dir, "vente").select(
        "client_id", "magasin_id", "date_achat", "montant_total", "received_at"
    )
    return CustomerVisits(spark, new_folder(spark, "visits")).backfill(sales)
