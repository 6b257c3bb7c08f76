"""Seasonal forecasts. Seasonality is estimated chain-wide, and levels per store or camera.

A single store or camera has too few events to estimate its own weekly seasonality, but all of them
share the same weekly pattern.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import deduplicate_head_counts
from comptoir.domain.values import HEAD_COUNT_RANGE, PERIOD_END, PERIOD_START
from comptoir.functions.amounts import zero_if_null, safe_divide
from comptoir.functions.times import (
    HOURS_PER_WEEK,
    hour_of,
    hour_of_week,
    interval_literal,
    timestamp_ntz_literal,
)
from comptoir.plans.sales.revenue import dense_daily_sales
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import read_tables

FORECAST_DAYS = 14
FORECAST_START = PERIOD_END - timedelta(days=FORECAST_DAYS - 1)

# Weights of the chain-wide prior, as pseudo-counts of readings per hour and heads per camera.
PRIOR_READINGS = 10
PRIOR_HEADS = 10


def forecast_daily_sales(
    sales: DataFrame, stores: DataFrame, history_start: date, start: date, days: int
) -> DataFrame:
    """Forecast each store's sales from its mean and the chain's weekday pattern and linear trend.

    The model is fitted on days from ``history_start`` up to but excluding ``start``. The output
    also includes the store's mean over those days and its actual sales.
    """
    is_training = F.col("sale_date") < F.lit(start)
    daily_sales = materialize(
        dense_daily_sales(
            sales, stores, history_start, start + timedelta(days=days - 1)
        )
        .withColumn("known", F.when(is_training, F.col("sales")))
        .drop("revenue")
    )
    day_offset = F.datediff("sale_date", F.lit(start))
    chain_sales = (
        daily_sales.groupBy("sale_date")
        .agg(F.sum("known").alias("known"))
        .withColumn(
            "usual", F.avg("known").over(Window.partitionBy(F.weekday("sale_date")))
        )
    )
    deseasonalized = safe_divide("known", "usual")
    mean, intercept, slope = chain_sales.agg(
        F.avg("known"),
        F.coalesce(F.regr_intercept(deseasonalized, day_offset), F.lit(1.0)),
        zero_if_null(F.regr_slope(deseasonalized, day_offset)),
    ).first()
    trend = F.greatest(intercept + slope * day_offset, F.lit(0.0))
    factors = chain_sales.select(
        "sale_date", (safe_divide("usual", F.lit(mean)) * trend).alias("factor")
    )

    baseline = zero_if_null(F.avg("known").over(Window.partitionBy("magasin_id")))
    return (
        daily_sales.withColumn("baseline_sales", baseline)
        .where(~is_training)
        .join(factors, "sale_date")
        .select(
            "magasin_id",
            "sale_date",
            (F.col("baseline_sales") * F.coalesce("factor", F.lit(1.0))).alias(
                "forecast_sales"
            ),
            "baseline_sales",
            F.col("sales").alias("actual_sales"),
        )
    )


def hourly_head_counts(head_counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Aggregate ``readings`` and ``heads`` per known camera and hour, adding the camera's store."""
    return (
        deduplicate_head_counts(head_counts)
        .groupBy("camera_id", hour_of("event_time").alias("hour_start"))
        .agg(F.count("*").alias("readings"), F.sum("nombre_clients").alias("heads"))
        .join(cameras, "camera_id")
    )


def weekly_seasonality(hourly_counts: DataFrame) -> np.ndarray:
    """Estimate the chain-wide mean head count for the 168 hours of the week, from Monday 00:00.

    Hours with few readings are shrunk toward the product of their hour-of-day and weekday effects.
    """
    slot_totals = hourly_counts.groupBy(hour_of_week("hour_start")).agg(
        F.sum("readings"), F.sum("heads")
    )
    readings, heads = np.zeros((2, HOURS_PER_WEEK))
    for slot, slot_readings, slot_heads in slot_totals.collect():
        readings[slot], heads[slot] = slot_readings, slot_heads
    readings = readings.reshape(7, 24)
    heads = heads.reshape(7, 24)

    global_mean = heads.sum() / max(readings.sum(), 1)
    hourly_means = (heads.sum(axis=0) + global_mean) / (readings.sum(axis=0) + 1)
    weekday_factors = (heads.sum(axis=1) + 1) / (readings @ hourly_means + 1)
    prior_means = np.outer(weekday_factors, hourly_means)
    return (
        (heads + PRIOR_READINGS * prior_means) / (readings + PRIOR_READINGS)
    ).ravel()


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def forecast_head_counts(
    head_counts: DataFrame, cameras: DataFrame, start: date, days: int
) -> DataFrame:
    """Forecast hourly head counts by scaling the chain's weekly seasonality by each camera's level.

    The model is fitted on readings before ``start``. Cameras with none use the chain-wide estimate.
    """
    hourly_counts = materialize(hourly_head_counts(head_counts, cameras))
    history = hourly_counts.where(F.col("hour_start") < timestamp_ntz_literal(start))
    seasonal_mean = F.lit(weekly_seasonality(history))[hour_of_week("hour_start")]
    level = (F.sum("heads") + PRIOR_HEADS) / (
        F.sum(F.col("readings") * seasonal_mean) + PRIOR_HEADS
    )
    camera_levels = history.groupBy("camera_id").agg(level.alias("level"))

    hour_offsets = cameras.select(
        "camera_id", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1)))
    )
    hour_start = timestamp_ntz_literal(start) + F.col("col") * interval_literal(
        timedelta(hours=1)
    )
    forecast = _clamp(
        F.coalesce("level", F.lit(1.0)) * seasonal_mean, *HEAD_COUNT_RANGE
    )
    return (
        hour_offsets.select("camera_id", hour_start.alias("hour_start"))
        .join(camera_levels, "camera_id", "left")
        .join(hourly_counts, ["camera_id", "hour_start"], "left")
        .select(
            "camera_id",
            "hour_start",
            forecast.alias("forecast_heads"),
            safe_divide("heads", "readings").alias("actual_heads"),
        )
    )


def store_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each store's daily number of sales two weeks ahead, alongside actual sales."""
    sales, stores = read_tables(spark, data_dir, "vente", "magasin")
    return forecast_daily_sales(sales, stores, PERIOD_START, start, days)


def footfall_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each camera's hourly head count for the next two weeks."""
    head_counts, cameras = read_tables(spark, data_dir, "frequentation", "camera")
    return forecast_head_counts(head_counts, cameras, start, days)
