"""Store revenue reports. Sales are aggregated before they are joined to other tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, explode_sale_lines
from comptoir.domain.values import PAYMENT_SHARES, PERIOD_END, PERIOD_START
from comptoir.functions.amounts import (
    amount_or_zero,
    basket_units,
    is_priced,
    line_amount,
    zero_if_null,
    safe_divide,
    sum_amount,
    sum_count,
)
from comptoir.functions.times import day_of, in_date_range, explode_date_range, month_of
from comptoir.operators.combine import union_all
from comptoir.operators.skew import skew_join
from comptoir.sources.tables import from_rows, read_table, read_tables


def revenue_by_store_and_payment(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales, units and revenue by store and payment method, including null keys."""
    totals = sales.groupBy("magasin_id", "mode_paiement").agg(
        F.count("*").alias("sales"),
        sum_count(basket_units()).alias("units"),
        sum_amount("montant_total").alias("revenue"),
    )
    store_names = stores.select("magasin_id", F.col("nom").alias("store_name"))
    return totals.join(store_names, "magasin_id", "left").select(
        "magasin_id", "mode_paiement", "store_name", "sales", "units", "revenue"
    )


def payment_shares(sales: DataFrame, expected_shares: Mapping[str, float]) -> DataFrame:
    """Compute the share of sales per raw payment method, including unused expected methods."""
    actual = sales.groupBy("mode_paiement").agg(F.count("*").alias("sales"))
    expected = from_rows(
        sales.sparkSession,
        expected_shares.items(),
        "mode_paiement string, share double",
    )
    total_sales = sales.select(F.count("*")).scalar()
    by_method = union_all([actual, expected]).groupBy("mode_paiement")
    return by_method.agg(
        sum_count("sales").alias("sales"),
        zero_if_null(F.max("share")).alias("expected_share"),
    ).select(
        "mode_paiement",
        "sales",
        safe_divide("sales", total_sales).alias("share"),
        "expected_share",
    )


def totals_by_basket_size(sales: DataFrame) -> DataFrame:
    """Aggregate sales, units and revenue by line count. A null basket has size 0."""
    return sales.groupBy(
        zero_if_null(F.array_size("details.quantite")).alias("basket_size")
    ).agg(
        F.count("*").alias("sales"),
        sum_count(basket_units()).alias("units"),
        sum_amount("montant_total").alias("revenue"),
        safe_divide(F.sum("montant_total"), F.count("montant_total")).alias(
            "mean_total"
        ),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales and revenue by store and ``sale_date``, omitting dates with no sales."""
    valid_sales = filter_not_null(sales, "magasin_id", "date_achat")
    return valid_sales.groupBy(
        "magasin_id", day_of("date_achat").alias("sale_date")
    ).agg(F.count("*").alias("sales"), sum_amount("montant_total").alias("revenue"))


def dense_daily_sales(
    sales: DataFrame, stores: DataFrame, start: date, end: date
) -> DataFrame:
    """Return :func:`daily_sales` for every known store and date in the range, zero-filling gaps."""
    date_spine = stores.select(
        "magasin_id", explode_date_range(start, end).alias("sale_date")
    )
    totals = daily_sales(sales.where(in_date_range("date_achat", start, end)))
    return date_spine.join(totals, ["magasin_id", "sale_date"], "left").withColumns(
        {"sales": zero_if_null("sales"), "revenue": amount_or_zero("revenue")}
    )


def revenue_trend(
    sales: DataFrame, stores: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute daily store revenue with rolling metrics. The windows rely on one row per day."""
    store_window = Window.partitionBy("magasin_id").orderBy("sale_date")
    month_window = Window.partitionBy("magasin_id", month_of("sale_date")).orderBy(
        "sale_date"
    )
    return dense_daily_sales(sales, stores, start, end).withColumns(
        {
            "revenue_7d": F.sum("revenue").over(store_window.rowsBetween(-6, 0)),
            "revenue_week_before": F.lag("revenue", 7).over(store_window),
            "month_to_date": F.sum("revenue").over(month_window),
        }
    )


def build_revenue_cube(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales, units and revenue for every combination of region, category and month.

    A sale has one store and one month, so distinct sale counts are additive across both dimensions.
    Only category needs a separate count. Subtotals are therefore computed from two small
    pre-aggregated tables, whereas a cube over the sale lines would shuffle each line eight times.
    """
    group_keys = ("magasin_id", "sale_month")
    derived_columns = {
        "sale_month": month_of("date_achat"),
        "details": F.filter("details", is_priced),
    }
    lines = skew_join(
        explode_sale_lines(sales.withColumns(derived_columns)),
        products.select("produit_id", "categorie"),
        "produit_id",
        spread_by="sale_id",
        sample_from=explode_sale_lines(sales, "produit_id"),
    )
    measures = F.sum("units").alias("units"), sum_amount("revenue").alias("revenue")
    by_sale = (
        lines.withColumns({"units": F.col("quantite"), "revenue": line_amount()})
        .groupBy("sale_id", *group_keys, "categorie")
        .agg(*measures, F.count_if(F.col("line_no") == 1).alias("first_lines"))
    )
    by_category = by_sale.groupBy(*group_keys, "categorie").agg(
        *measures,
        F.count("*").alias("with_category"),
        F.sum("first_lines").alias("first_lines"),
    )
    # For all-category totals, count each sale once, under the category of its first line.
    stack_expr = "stack(2, 'C', categorie, with_category, '-', NULL, first_lines)"
    totals = by_category.selectExpr(
        *group_keys,
        "units",
        "revenue",
        f"{stack_expr} AS (category_grain, categorie, sales)",
    ).join(stores.select("magasin_id", "region"), "magasin_id", "left")

    category_keys = ["category_grain", "categorie"]
    dimension_sets = ([], ["region"], ["sale_month"], ["region", "sale_month"])
    grain = F.concat(
        F.when(F.grouping("region") == 0, "R").otherwise("-"),
        "category_grain",
        F.when(F.grouping("sale_month") == 0, "M").otherwise("-"),
    )
    return (
        totals.groupingSets(
            [category_keys + dims for dims in dimension_sets],
            *category_keys,
            "region",
            "sale_month",
        )
        .agg(
            grain.alias("grain"),
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            sum_amount("revenue").alias("revenue"),
        )
        .select(
            "grain", "region", "categorie", "sale_month", "sales", "units", "revenue"
        )
    )


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by store and payment method."""
    return revenue_by_store_and_payment(
        *read_tables(spark, data_dir, "vente", "magasin")
    ).drop("units")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment method's share of sales with the expected share."""
    return payment_shares(read_table(spark, data_dir, "vente"), PAYMENT_SHARES)


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, units and revenue per basket size."""
    return totals_by_basket_size(read_table(spark, data_dir, "vente"))


def store_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Report daily store revenue with a 7-day rolling sum, 7-day lag and month-to-date total."""
    return revenue_trend(*read_tables(spark, data_dir, "vente", "magasin"), start, end)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, units and revenue by region, category and month, with all subtotals."""
    return build_revenue_cube(
        *read_tables(spark, data_dir, "vente", "magasin", "produit")
    )
