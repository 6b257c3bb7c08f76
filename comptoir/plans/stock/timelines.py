"""Time-series analysis of shelf stock readings and their reconciliation with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import (
    filter_not_null,
    explode_sale_lines,
    deduplicate_stock_readings,
)
from comptoir.domain.values import SHELF_KEY
from comptoir.functions.amounts import sum_count
from comptoir.functions.times import seconds_between
from comptoir.operators.combine import union_all
from comptoir.operators.ordered import as_of_join, with_preceding_aggregates
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import read_table, read_tables


def find_stockout_periods(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive zero-stock readings, with the restock that ended it, if any.

    The zero readings of a run and its restock all share the same preceding in-stock reading, so
    that reading's timestamp serves as the grouping key.
    """
    stock_level = F.col("niveau_stock")
    event_time = F.col("event_time")
    is_stockout = stock_level == 0
    stock_levels = with_preceding_aggregates(
        materialize(deduplicate_stock_readings(readings)),
        SHELF_KEY,
        ["event_time"],
        latest={
            "previous_level": stock_level,
            "last_stocked": F.when(~is_stockout, event_time),
        },
    )
    runs = stock_levels.where(is_stockout | (F.col("previous_level") == 0)).groupBy(
        *SHELF_KEY, "last_stocked"
    )
    return (
        runs.agg(
            F.min(event_time).alias("started_at"),
            F.count_if(is_stockout).alias("zero_readings"),
            F.max(F.when(~is_stockout, event_time)).alias("ended_at"),
            F.max(F.when(~is_stockout, stock_level)).alias("refill_level"),
        )
        .withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
        .drop("last_stocked")
    )


def lines_with_shelf_level(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each sale line to its shelf's latest reading at or before the sale, regardless of age."""
    lines = explode_sale_lines(sales, "produit_id").select(
        "sale_id", "line_no", *SHELF_KEY, "date_achat"
    )
    stock_levels = materialize(deduplicate_stock_readings(readings)).select(
        *SHELF_KEY, "niveau_stock", F.col("event_time").alias("reading_time")
    )
    return as_of_join(
        lines,
        stock_levels,
        SHELF_KEY,
        event_time="date_achat",
        state_time="reading_time",
        event_id="sale_id",
    )


def shelf_intervals(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute ``units_sold`` in each interval ``(from_time, to_time]`` between shelf readings.

    Sale lines and readings are sorted into one timeline, with lines first on ties, and each row is
    grouped by the preceding reading. The interval after a shelf's last reading is open-ended, with
    a null ``to_time``, and is returned only if it contains a sale.
    """
    stock_levels = materialize(deduplicate_stock_readings(readings))
    lines = filter_not_null(
        explode_sale_lines(sales, "produit_id", "quantite"),
        *SHELF_KEY,
        "date_achat",
        "quantite"
    )
    sale_events = lines.select(
        *SHELF_KEY, F.col("date_achat").alias("event_time"), "sale_id", "quantite"
    )
    sale_events, _ = split_by_bitmap_filter(sale_events, stock_levels, SHELF_KEY)
    is_reading = F.col("niveau_stock").isNotNull()
    reading_time = F.when(is_reading, F.col("event_time"))
    timeline = with_preceding_aggregates(
        union_all([stock_levels, sale_events]),
        SHELF_KEY,
        ["event_time", is_reading, "sale_id"],
        latest={"from_time": reading_time, "from_level": "niveau_stock"},
    )
    intervals = filter_not_null(timeline, "from_time").groupBy(*SHELF_KEY, "from_time")
    return intervals.agg(
        F.max(reading_time).alias("to_time"),
        F.max("from_level").alias("from_level"),
        F.max("niveau_stock").alias("to_level"),
        sum_count("quantite").alias("units_sold"),
    )


def unexplained_movements(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute stock changes not explained by sales: shrinkage if negative, delivery if positive."""
    discrepancy = F.col("to_level") - F.col("from_level") + F.col("units_sold")
    closed_intervals = filter_not_null(shelf_intervals(readings, sales), "to_time")
    return closed_intervals.withColumn("unexplained", discrepancy)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a product was out of stock in a store, and how long they lasted."""
    return find_stockout_periods(read_table(spark, data_dir, "releve_stock"))


def stock_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale line with the store's last known stock level as of the time of sale."""
    return lines_with_shelf_level(
        *read_tables(spark, data_dir, "vente", "releve_stock")
    )


def stock_movement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change between consecutive shelf readings with the units sold in between."""
    return unexplained_movements(*read_tables(spark, data_dir, "releve_stock", "vente"))
