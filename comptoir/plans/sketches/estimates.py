"""Estimates from mergeable sketches. Only fixed-size summaries are shuffled, never raw rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, explode_sale_lines
from comptoir.functions import ColumnOrName
from comptoir.functions.amounts import sum_count
from comptoir.functions.times import day_of, month_of
from comptoir.operators.combine import union_all
from comptoir.operators.ordered import with_row_number
from comptoir.sources.scratch import materialize_with_metrics, new_folder, write_table
from comptoir.sources.tables import read_table, read_tables

# Sketches of 2^14 entries have a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ACTIVE_WINDOW_DAYS = (1, 7, 28)


def _customer_sketches(sales: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    sketch = F.hll_sketch_agg("client_id", SKETCH_BITS)
    grouped = filter_not_null(sales, "client_id", "date_achat").groupBy(*group_keys)
    return grouped.agg(F.count("*").alias("sales"), sketch.alias("sketch"))


def estimate_distinct_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month. A null key marks a total over that column.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    store, month = "magasin_id", "sale_month"
    sketches = _customer_sketches(
        filter_not_null(sales, store), store, month_of("date_achat").alias(month)
    )
    measures = (
        sum_count("sales").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    group_totals = sketches.groupingSets(
        [[store, month], [store], [month]], store, month
    ).agg(*measures)
    return union_all([group_totals, sketches.agg(*measures)])


def estimate_sale_total_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate quantiles of sale totals per store. Results are observed values, not interpolated."""
    estimates = F.percentile_approx(
        "montant_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(sales, "magasin_id", "montant_total")
        .groupBy("magasin_id")
        .agg(
            F.count("*").alias("sales"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(sales: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every product on at least ``share`` of sale lines, and none below ``share / 2``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count. It is
    sized for an error of ``share / 4``, and the threshold is set midway between the two bounds.
    """
    num_counters = math.ceil(3.5 * 4 / share)
    top_k = math.ceil(2 / share)
    summary = filter_not_null(
        explode_sale_lines(sales, "produit_id"), "produit_id"
    ).agg(
        F.count("*").alias("total_lines"),
        F.expr(f"approx_top_k(produit_id, {top_k}, {num_counters})").alias("top"),
    )
    candidates = summary.select(
        F.inline("top").alias("produit_id", "estimated_lines"), "total_lines"
    )
    return candidates.where(
        F.col("estimated_lines") >= 0.75 * share * F.col("total_lines")
    )


def estimate_store_overlap(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate customer intersection and union sizes for each pair of known stores with customers.

    The self-join uses one theta sketch per store rather than customer-level rows. Stores are
    numbered and joined only to higher-numbered stores, so the cost is linear in the output size.
    """
    sketches, metrics = materialize_with_metrics(
        filter_not_null(sales, "client_id")
        .groupBy("magasin_id")
        .agg(F.theta_sketch_agg("client_id", SKETCH_BITS).alias("sketch"))
        .join(stores.select("magasin_id"), "magasin_id"),
        stores=F.count("*"),
    )
    numbered = with_row_number(sketches, ["magasin_id"], "place")
    other_stores = numbered.select(
        "place", F.col("magasin_id").alias("other_id"), F.col("sketch").alias("other")
    )
    other_row_number = F.explode(
        F.sequence(F.col("place") + 1, F.lit(metrics["stores"]))
    )
    pairs = numbered.where(F.col("place") < metrics["stores"]).withColumn(
        "place", other_row_number
    )
    union_size = F.theta_sketch_estimate(F.theta_union("sketch", "other", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("sketch", "other"))
    return pairs.join(other_stores, "place").select(
        "magasin_id",
        "other_id",
        F.least(intersection_size, union_size).alias("shared_customers"),
        union_size.alias("either_customers"),
    )


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog sketch of customers for each date."""
    return _customer_sketches(sales, day_of("date_achat").alias("sale_date"))


def rolling_active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active customers over trailing 1, 7 and 28 days, using only the daily sketches."""
    windowed_sketches = daily_sketches.withColumn(
        "span", F.explode(F.lit(list(ACTIVE_WINDOW_DAYS)))
    )
    window_end_dates = F.sequence(
        "sale_date", F.date_add("sale_date", F.col("span") - 1)
    )
    active_counts = (
        windowed_sketches.withColumn("sale_date", F.explode(window_end_dates))
        .groupBy("sale_date", "span")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active"))
    )
    pivot_columns = (
        F.max(F.when(F.col("span") == window_days, F.col("active"))).alias(
            f"active_{window_days}d"
        )
        for window_days in ACTIVE_WINDOW_DAYS
    )
    return daily_sketches.drop("sketch").join(
        active_counts.groupBy("sale_date").agg(*pivot_columns), "sale_date"
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buying customers per store and month, with subtotals and a grand total."""
    return estimate_distinct_customers(read_table(spark, data_dir, "vente"))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale totals per store."""
    return estimate_sale_total_quantiles(read_table(spark, data_dir, "vente"))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in sale lines without computing a count for every product."""
    return heavy_hitters(read_table(spark, data_dir, "vente"))


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customers each pair of stores shares, to identify competing stores."""
    return estimate_store_overlap(*read_tables(spark, data_dir, "vente", "magasin"))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active customers from stored daily sketches."""
    daily_sketches = daily_customer_sketches(read_table(spark, data_dir, "vente"))
    stored_sketches = write_table(
        daily_sketches, f"{new_folder(spark, 'summaries')}/daily_customers"
    )
    return rolling_active_customers(stored_sketches)
