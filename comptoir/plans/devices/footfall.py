"""Footfall reports. Readings are pre-aggregated per camera before being joined to stores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, deduplicate_head_counts
from comptoir.functions.amounts import safe_divide, sum_amount, sum_count
from comptoir.functions.times import day_of, iso_weekday
from comptoir.operators.combine import union_all
from comptoir.plans.sales.revenue import daily_sales
from comptoir.sources.tables import read_tables


def daily_conversion(
    sales: DataFrame, head_counts: DataFrame, cameras: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute sales and revenue per visitor for each known store and day with sales or readings."""
    footfall = (
        deduplicate_head_counts(head_counts)
        .groupBy("camera_id", day_of("event_time").alias("activity_date"))
        .agg(
            F.count("*").alias("readings"), F.sum("nombre_clients").alias("head_count")
        )
        .join(cameras, "camera_id")
    )
    sales_totals = daily_sales(sales).withColumnRenamed("sale_date", "activity_date")
    return (
        union_all([footfall, sales_totals])
        .groupBy("magasin_id", "activity_date")
        .agg(
            *(
                sum_count(name).alias(name)
                for name in ("readings", "head_count", "sales")
            ),
            sum_amount("revenue").alias("revenue"),
        )
        .join(stores.select("magasin_id"), "magasin_id")
        .withColumn("sales_per_head", safe_divide("sales", "head_count"))
        .withColumn("revenue_per_head", safe_divide("revenue", "head_count"))
    )


def weekly_footfall_profile(head_counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute the mean, 90th percentile and peak head count per store, weekday and hour.

    A count has only sixteen possible values, so the exact percentile comes from a small histogram.
    """
    group_keys = ("magasin_id", "weekday_no", "hour_no")
    head_count = F.col("nombre_clients")
    freq = F.col("count")
    histograms = (
        deduplicate_head_counts(head_counts)
        .withColumns(
            {"weekday_no": iso_weekday("event_time"), "hour_no": F.hour("event_time")}
        )
        .groupBy("camera_id", "weekday_no", "hour_no", head_count)
        .count()
        .join(filter_not_null(cameras, "magasin_id"), "camera_id")
    )
    window = Window.partitionBy(*group_keys)
    cumulative_freq = F.sum(freq).over(window.orderBy(head_count))
    flagged = histograms.withColumn(
        "covers", cumulative_freq * 10 >= F.sum(freq).over(window) * 9
    )
    return flagged.groupBy(*group_keys).agg(
        F.sum(freq).alias("readings"),
        safe_divide(F.sum(head_count * freq), F.sum(freq)).alias("mean_heads"),
        F.min(F.when(F.col("covers"), head_count)).alias("p90_heads"),
        F.max(head_count).alias("peak_heads"),
    )


def footfall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's daily footfall-to-sales conversion."""
    tables = read_tables(spark, data_dir, "vente", "frequentation", "camera", "magasin")
    return daily_conversion(*tables)


def footfall_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's typical and peak head counts by weekday and hour, for staffing."""
    return weekly_footfall_profile(
        *read_tables(spark, data_dir, "frequentation", "camera")
    )
