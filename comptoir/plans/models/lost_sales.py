"""Estimates of sales lost to stockouts.

A stockout costs nothing at night and a lot on a Saturday afternoon, so time is measured in
*trading hours*: clock hours weighted by the store's footfall, normalized to 168 per week. A shelf's
demand per trading hour is estimated from its sales outside known stockouts and from the product's
sales across all stores, and is then applied to the stockout intervals.
"""

from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, explode_sale_lines
from comptoir.domain.values import PERIOD_END, PERIOD_START, SHELF_KEY
from comptoir.functions.amounts import AMOUNT_TYPE, zero_if_null, safe_divide, sum_count
from comptoir.functions.times import (
    HOURS_PER_WEEK,
    day_of,
    in_date_range,
    hour_of_week,
    timestamp_ntz_literal,
    on_or_before,
    seconds_between,
)
from comptoir.operators.combine import union_all
from comptoir.operators.skew import skew_join
from comptoir.plans.models.forecasts import (
    PRIOR_READINGS,
    hourly_head_counts,
    weekly_seasonality,
)
from comptoir.plans.stock.levels import current_levels
from comptoir.plans.stock.timelines import shelf_intervals
from comptoir.sources.scratch import materialize, materialize_with_metrics
from comptoir.sources.tables import read_tables

# Weight of the product's chain-wide demand prior, as a pseudo-count of units sold per shelf.
PRIOR_UNITS = 10
# Minimum weight of an hour, even with no footfall, so that weekly weights never sum to 0.
MIN_HEADS = 1e-3


def _cumulative_trading_hours(
    hourly_counts: DataFrame, seasonality: np.ndarray
) -> DataFrame:
    """Return cumulative trading hours at hours 0 to 168 of the week for each store with cameras."""
    slot_totals = hourly_counts.groupBy(
        "magasin_id", hour_of_week("hour_start").alias("slot")
    ).agg(F.sum("readings").alias("readings"), F.sum("heads").alias("heads"))
    dense_slots = (
        filter_not_null(hourly_counts, "magasin_id")
        .select("magasin_id")
        .distinct()
        .select("magasin_id", F.posexplode(F.lit(seasonality)).alias("slot", "usual"))
        .join(slot_totals, ["magasin_id", "slot"], "left")
    )
    smoothed_heads = zero_if_null("heads") + PRIOR_READINGS * F.col("usual")
    weight_sum = F.sum(smoothed_heads / (zero_if_null("readings") + PRIOR_READINGS))
    window = Window.partitionBy("magasin_id")
    elapsed = (
        HOURS_PER_WEEK
        * weight_sum.over(window.orderBy("slot"))
        / weight_sum.over(window)
    )
    cumulative_hours = F.array_prepend(F.sort_array(F.collect_list("elapsed")), 0.0)
    return (
        dense_slots.withColumn("elapsed", elapsed)
        .groupBy("magasin_id")
        .agg(cumulative_hours.alias("clock"))
    )


def _trading_hours_at(hours_since_monday: Column) -> Column:
    whole_hours = F.floor(hours_since_monday)
    slot = (whole_hours % HOURS_PER_WEEK).cast("int")
    lower = F.col("clock")[slot]
    upper = F.col("clock")[slot + 1]
    return (
        whole_hours
        - slot
        + lower
        + (hours_since_monday - whole_hours) * (upper - lower)
    )


def _make_duration_transform(
    head_counts: DataFrame, cameras: DataFrame, start: date
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform adding each interval's ``hours`` and ``trading_hours`` since ``start``."""
    hourly_counts = materialize(hourly_head_counts(head_counts, cameras))
    seasonality = weekly_seasonality(hourly_counts) + MIN_HEADS
    chain_cumulative_hours = (
        HOURS_PER_WEEK * np.cumsum([0, *seasonality]) / seasonality.sum()
    )
    store_cumulative_hours = materialize(
        _cumulative_trading_hours(hourly_counts, seasonality)
    )

    week_start = timestamp_ntz_literal(start - timedelta(days=start.weekday()))
    bounds = {
        name: F.greatest(
            seconds_between(week_start, time_col) / 3600, F.lit(24.0 * start.weekday())
        )
        for name, time_col in (("begin", "from_time"), ("end", "to_time"))
    }
    start_hour, end_hour = map(F.col, bounds)
    return lambda intervals: (
        skew_join(
            intervals, store_cumulative_hours, "magasin_id", spread_by="from_time"
        )
        .withColumns(
            {"clock": F.coalesce("clock", F.lit(chain_cumulative_hours)), **bounds}
        )
        .withColumn("hours", end_hour - start_hour)
        .withColumn(
            "trading_hours", _trading_hours_at(end_hour) - _trading_hours_at(start_hour)
        )
        .drop("clock", *bounds)
    )


def _stockout_intervals(readings: DataFrame, sales: DataFrame, end: date) -> DataFrame:
    """Return the intervals that start with a stock level of 0, with their ``units_sold``."""
    intervals = shelf_intervals(readings.where(on_or_before("event_time", end)), sales)
    trailing_intervals = current_levels(readings, end).select(
        *SHELF_KEY,
        F.col("event_time").alias("from_time"),
        timestamp_ntz_literal(end + timedelta(days=1)).alias("to_time"),
        F.col("niveau_stock").alias("from_level"),
    )
    # An open interval contributes only units sold; its duration comes from ``trailing_intervals``.
    closed_intervals = intervals.withColumn(
        "to_time", F.coalesce("to_time", "from_time")
    )
    return materialize(
        union_all([closed_intervals, trailing_intervals]).where("from_level = 0")
    )


def estimate_lost_sales(
    sales: DataFrame,
    readings: DataFrame,
    products: DataFrame,
    head_counts: DataFrame,
    cameras: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Estimate lost units and revenue, with one row per shelf that had a stockout in the period.

    A stock level is carried forward to the next reading or the end of the period, and a store is
    considered open from the day of its first sale. Units sold during a reported stockout are
    deducted from the loss. Revenue uses the list price, and is null if there is none.
    """
    sales = sales.where(in_date_range("date_achat", start, end))
    with_durations = _make_duration_transform(head_counts, cameras, start)
    stockouts = (
        with_durations(_stockout_intervals(readings, sales, end))
        .groupBy(*SHELF_KEY)
        .agg(
            F.sum("hours").alias("empty_hours"),
            F.sum("trading_hours").alias("empty_trading_hours"),
            sum_count("units_sold").alias("sold_while_empty"),
        )
    )
    lines = filter_not_null(
        explode_sale_lines(sales, "produit_id", "quantite"), *SHELF_KEY
    ).where("quantite > 0")
    first_day = day_of(F.min("date_achat")).cast("timestamp_ntz").alias("from_time")
    shelf_sales = lines.groupBy(*SHELF_KEY).agg(
        F.sum("quantite").alias("units"), first_day
    )
    shelf_sales, chain_metrics = materialize_with_metrics(
        shelf_sales, units=sum_count("units")
    )
    stores = shelf_sales.groupBy("magasin_id").agg(
        F.sum("units").alias("units"),
        F.min("from_time").alias("from_time"),
        timestamp_ntz_literal(end + timedelta(days=1)).alias("to_time"),
    )
    sales_rate = safe_divide("units", "trading_hours").alias("store_pace")
    stores = materialize(
        with_durations(stores).select("magasin_id", "trading_hours", sales_rate)
    )

    shelves = materialize(shelf_sales.join(stockouts, list(SHELF_KEY), "full"))
    shelves = skew_join(shelves, stores, "magasin_id", spread_by="produit_id").fillna(0)
    shelves = shelves.withColumns(
        {
            "stocked_units": F.greatest(
                F.col("units") - F.col("sold_while_empty"), F.lit(0)
            ),
            "missed_hours": F.least("empty_trading_hours", "trading_hours"),
        }
    )
    # Estimate the product's share of all units sold chain-wide while it was in stock.
    units_during_stockouts = F.sum(F.col("store_pace") * F.col("missed_hours"))
    share = F.sum("stocked_units") / F.greatest(
        chain_metrics["units"] - units_during_stockouts, F.lit(1)
    )
    product_shares = shelves.groupBy("produit_id").agg(share.alias("share"))

    prior_rate = F.col("share") * F.col("store_pace")
    expected_units = prior_rate * (F.col("trading_hours") - F.col("missed_hours"))
    demand_rate = (
        prior_rate
        * (F.col("stocked_units") + PRIOR_UNITS)
        / (expected_units + PRIOR_UNITS)
    )
    lost_units = F.greatest(
        demand_rate * F.col("empty_trading_hours") - F.col("sold_while_empty"),
        F.lit(0.0),
    )
    return (
        shelves.where(F.col("empty_hours") > 0)
        .join(product_shares, "produit_id")
        .join(
            products.where(F.col("prix") > 0).select("produit_id", "prix"),
            "produit_id",
            "left",
        )
        .select(
            *SHELF_KEY,
            "empty_hours",
            "empty_trading_hours",
            demand_rate.alias("units_per_hour"),
            "sold_while_empty",
            lost_units.alias("lost_units"),
            (lost_units * F.col("prix")).cast(AMOUNT_TYPE).alias("lost_revenue"),
        )
    )


def lost_sales_estimate(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Estimate the units and revenue lost to stockouts per store and product."""
    table_names = ("vente", "releve_stock", "produit", "frequentation", "camera")
    return estimate_lost_sales(*read_tables(spark, data_dir, *table_names), start, end)
