"""Streaming alerts that compare each event with preceding or following events in event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import (
    filter_not_null,
    explode_sale_lines,
    filter_valid_stock_readings,
)
from comptoir.domain.values import SHELF_KEY
from comptoir.functions.times import interval_literal, seconds_between
from comptoir.operators.combine import union_all
from comptoir.operators.ordered import with_preceding_aggregates
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.operators.ranking import latest_per_key
from comptoir.sources.outputs import KeyedTable
from comptoir.sources.scratch import materialize, new_folder
from comptoir.sources.tables import read_table, read_tables
from comptoir.streaming.job import is_on_time
from comptoir.streaming.windowed_job import OrderedJob

LOW_STOCK = 10
MIN_TRAVEL_TIME = timedelta(minutes=10)
STOCKOUT_WINDOW = timedelta(hours=6)


class LowStockAlerts(OrderedJob):
    """Emit one alert each time a shelf falls below ``LOW_STOCK``, or is first seen below it.

    The previous reading can be arbitrarily old, so the job persists it in the ``levels`` table.
    """

    LEVEL_SCHEMA = """
        reading_id bigint, magasin_id bigint, produit_id bigint, event_time timestamp_ntz,
        niveau_stock int"""
    RESULT_SCHEMA = f"{LEVEL_SCHEMA}, previous_level int"
    STEP = timedelta(minutes=1)

    @property
    def levels(self) -> KeyedTable:
        """The latest finalized reading per shelf. Each batch upserts only the changed shelves."""
        return KeyedTable(
            self.spark, f"{self.folder}/levels", self.LEVEL_SCHEMA, SHELF_KEY
        )

    def events(self, readings: DataFrame) -> list[DataFrame]:
        return [
            filter_valid_stock_readings(readings)
            .where(is_on_time("event_time"))
            .select(self.levels.columns)
        ]

    def write_results(self, events: DataFrame, version: int) -> None:
        readings = latest_per_key(events, [*SHELF_KEY, "event_time"], ["reading_id"])
        previous = self.levels.read(as_of=version - 1).join(
            events, list(SHELF_KEY), "left_semi"
        )
        all_readings = materialize(union_all([readings, previous]))
        levels = with_preceding_aggregates(
            all_readings,
            SHELF_KEY,
            ["event_time"],
            latest={"previous_level": "niveau_stock"},
        )
        was_low = (F.col("previous_level") < LOW_STOCK).eqNullSafe(True)
        alerts = levels.where(
            F.col("due") & (F.col("niveau_stock") < LOW_STOCK) & ~was_low
        )
        self.table.commit(alerts, version)
        self.levels.commit(
            latest_per_key(all_readings, SHELF_KEY, ["event_time"]), version
        )


class CardSharingAlerts(OrderedJob):
    """Flag each sale whose card was last used in another store within ``MIN_TRAVEL_TIME``."""

    RESULT_SCHEMA = """
        sale_id bigint, client_id bigint, magasin_id bigint, previous_sale_id bigint,
        previous_magasin_id bigint, gap_seconds double"""
    STEP = LOOK_BACK = MIN_TRAVEL_TIME

    def events(self, sales: DataFrame) -> list[DataFrame]:
        on_time = filter_not_null(sales, "client_id", "magasin_id").where(
            is_on_time("date_achat")
        )
        return [
            on_time.selectExpr(
                "sale_id", "client_id", "magasin_id", "date_achat AS event_time"
            )
        ]

    def write_results(self, events: DataFrame, version: int) -> None:
        lag_columns = {
            f"previous_{name}": name for name in ("sale_id", "magasin_id", "event_time")
        }
        alerts = (
            with_preceding_aggregates(
                events, ["client_id"], ["event_time", "sale_id"], latest=lag_columns
            )
            .where(F.col("due") & (F.col("magasin_id") != F.col("previous_magasin_id")))
            .withColumn(
                "gap_seconds", seconds_between("previous_event_time", "event_time")
            )
            .where(F.col("gap_seconds") <= MIN_TRAVEL_TIME.total_seconds())
        )
        self.table.commit(alerts, version)


class SalesAfterStockout(OrderedJob):
    """Count a shelf's sales and units sold within ``STOCKOUT_WINDOW`` after each stockout reading.

    A stream-stream join would pair every stockout reading with every matching sale line. Instead,
    the job takes the difference between the shelf's running totals at the window's end and start.
    While one stream is idle, the other's events are buffered in the state store, not dropped. After
    a restart, Spark emits no further output until both streams have received new data.
    """

    RESULT_SCHEMA = """
        reading_id bigint, magasin_id bigint, produit_id bigint, event_time timestamp_ntz,
        sales bigint, units bigint"""
    STEP = LOOK_AHEAD = STOCKOUT_WINDOW

    def events(self, readings: DataFrame, sales: DataFrame) -> list[DataFrame]:
        levels = filter_not_null(readings, *SHELF_KEY).where(is_on_time("event_time"))
        lines = explode_sale_lines(
            sales.where(is_on_time("date_achat")), "produit_id", "quantite"
        )
        valid_lines = filter_not_null(lines, *SHELF_KEY).where(F.col("quantite") > 0)
        valid_lines = valid_lines.withColumnRenamed("date_achat", "event_time")
        return [
            levels.selectExpr(
                "reading_id AS event_id", *SHELF_KEY, "event_time", "niveau_stock"
            ),
            valid_lines.selectExpr(
                "sale_id AS event_id", *SHELF_KEY, "event_time", "line_no", "quantite"
            ),
        ]

    def matters(self) -> Column:
        return F.col("quantite").isNotNull() | (F.col("niveau_stock") == 0)

    def needed(self, events: DataFrame) -> DataFrame:
        stockouts = events.where(F.col("due") & (F.col("niveau_stock") == 0))
        candidates, _ = split_by_bitmap_filter(
            events, stockouts, ["window", *SHELF_KEY]
        )
        return candidates

    def write_results(self, events: DataFrame, version: int) -> None:
        event_time = F.col("event_time")
        sign = F.col("sign")
        window_bounds = F.array(
            F.struct(event_time.alias("at"), F.lit(-1).alias("sign")),
            F.struct(
                (event_time + interval_literal(STOCKOUT_WINDOW)).alias("at"),
                F.lit(1).alias("sign"),
            ),
        )
        event_key = ("event_id", *SHELF_KEY, "event_time")
        stockouts = events.where(F.col("due") & (F.col("niveau_stock") == 0))
        boundaries = stockouts.select(*event_key, F.inline(window_bounds))
        lines = filter_not_null(events, "quantite")
        sales = (
            lines.groupBy(*event_key)
            .agg(F.sum("quantite").alias("quantite"))
            .withColumn("at", event_time)
        )
        # Sales have a null sign, so they sort before boundary rows with the same timestamp.
        running_totals = with_preceding_aggregates(
            materialize(union_all([boundaries, sales])),
            SHELF_KEY,
            ["at", "sign", "event_id"],
            totals={"sales": sign.isNull().cast("int"), "units": "quantite"},
        )
        reading_key = (F.col("event_id").alias("reading_id"), *SHELF_KEY, "event_time")
        totals = (F.sum(sign * F.col(name)).alias(name) for name in ("sales", "units"))
        self.table.commit(
            filter_not_null(running_totals, "sign").groupBy(*reading_key).agg(*totals),
            version,
        )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock readings and emit one alert each time a shelf falls below ten units."""
    readings = read_table(spark, data_dir, "releve_stock")
    return LowStockAlerts(spark, new_folder(spark, "low-stock")).backfill(readings)


def stream_card_sharing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and flag customer cards used in two different stores within ten minutes."""
    sales = read_table(spark, data_dir, "vente").select(
        "sale_id", "client_id", "magasin_id", "date_achat", "received_at"
    )
    return CardSharingAlerts(spark, new_folder(spark, "card-sharing")).backfill(sales)


def stream_sales_after_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the stock and sales streams to detect products still selling after a stockout."""
    readings, sales = read_tables(spark, data_dir, "releve_stock", "vente")
    sales = sales.select(
        "sale_id", "magasin_id", "date_achat", "details", "received_at"
    )
    return SalesAfterStockout(spark, new_folder(spark, "after-stockout")).backfill(
        readings, sales
    )
