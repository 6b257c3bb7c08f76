"""Sensor and camera monitoring: coverage and reporting gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null
from comptoir.functions.times import period_number, seconds_between
from comptoir.operators.combine import union_tagged
from comptoir.sources.tables import read_tables


def compute_camera_coverage(
    stores: DataFrame, cameras: DataFrame, head_counts: DataFrame
) -> DataFrame:
    """Count cameras, reporting cameras and distinct readings for every store."""
    per_camera = head_counts.groupBy("camera_id").agg(
        F.count_distinct("reading_id").alias("readings"),
        F.max("received_at").alias("last_received_at"),
    )
    per_store = (
        cameras.join(per_camera, "camera_id", "left")
        .groupBy("magasin_id")
        .agg(
            F.count("*").alias("cameras"),
            F.count("readings").alias("reporting_cameras"),
            F.sum("readings").alias("readings"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    store_names = stores.select("magasin_id", F.col("nom").alias("store_name"))
    coverage = store_names.join(per_store, "magasin_id", "left")
    return coverage.fillna(0, ["cameras", "reporting_cameras", "readings"])


def find_reporting_gaps(
    devices: DataFrame, readings: DataFrame, key: str, longer_than: timedelta
) -> DataFrame:
    """Find each device's reporting gaps over ``longer_than``, up to the feed's last arrival.

    A device that never reported gets one row with null gap columns. No such gap fits inside a time
    bucket of that length, so only a device's first and last arrival per bucket matter. This leaves
    one row per bucket for even the busiest device.
    """
    time_bucket = period_number("received_at", longer_than)
    bucket_bounds = readings.groupBy(key, time_bucket).agg(
        F.min("received_at").alias("first_heard"),
        F.max("received_at").alias("silent_from"),
    )
    next_arrival = F.lead("first_heard").over(
        Window.partitionBy(key).orderBy("first_heard")
    )
    feed_end = readings.select(F.max("received_at")).scalar()
    gap_seconds = seconds_between("silent_from", F.coalesce("silent_until", feed_end))
    return (
        devices.select(key)
        .join(bucket_bounds, key, "left")
        .select(
            F.col(key).alias("device_id"),
            "silent_from",
            next_arrival.alias("silent_until"),
        )
        .withColumn("silent_seconds", gap_seconds)
        .where(
            F.isnull("silent_from")
            | (F.col("silent_seconds") > longer_than.total_seconds())
        )
    )


def infer_sensor_stores(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Find each sensor's most frequently reported store and count its readings for other stores."""
    per_store = (
        filter_not_null(readings, "magasin_id")
        .groupBy("capteur_id", "magasin_id")
        .agg(F.count_distinct("reading_id").alias("readings"))
    )
    per_sensor = per_store.groupBy("capteur_id").agg(
        F.min_by("magasin_id", F.struct(-F.col("readings"), "magasin_id")).alias(
            "magasin_id"
        ),
        F.count("*").alias("stores"),
        F.sum("readings").alias("readings"),
        (F.sum("readings") - F.max("readings")).alias("stray_readings"),
    )
    enriched = sensors.select("capteur_id", "type_capteur").join(
        per_sensor, "capteur_id", "left"
    )
    return enriched.fillna(0, ["stores", "readings", "stray_readings"])


def camera_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cameras each store has and how many of them send readings."""
    return compute_camera_coverage(
        *read_tables(spark, data_dir, "magasin", "camera", "frequentation")
    )


def device_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find sensors and cameras with past or ongoing gaps over ``longer_than``, or no readings."""
    gaps_by_type = {
        device: find_reporting_gaps(
            *read_tables(spark, data_dir, device, feed), f"{device}_id", longer_than
        )
        for device, feed in (("capteur", "releve_stock"), ("camera", "frequentation"))
    }
    return union_tagged("device_type", gaps_by_type)


def sensor_home_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sensor's store from its readings, since the sensor table does not record it."""
    return infer_sensor_stores(*read_tables(spark, data_dir, "capteur", "releve_stock"))
