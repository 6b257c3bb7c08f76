"""Product catalogue reports: contents, revenue rankings and pricing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, explode_sale_lines
from comptoir.functions.amounts import (
    amount_or_zero,
    line_amount,
    safe_divide,
    sum_amount,
)
from comptoir.functions.labels import aisle_label, product_label, store_label
from comptoir.functions.times import day_of, month_of
from comptoir.operators.combine import union_tagged
from comptoir.operators.ordered import with_preceding_aggregates
from comptoir.operators.ranking import mode_per_key, top_n_per_key
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize_with_metrics
from comptoir.sources.tables import read_table, read_tables

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold
# exceeds the combined share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def category_metrics(products: DataFrame) -> DataFrame:
    """Aggregate product count, availability, price range and stock value per raw category value."""
    is_in_stock = F.col("stock") > 0
    return products.groupBy("categorie").agg(
        F.count("*").alias("products"),
        F.count_if(is_in_stock).alias("in_stock"),
        F.min("prix").alias("min_prix"),
        F.max("prix").alias("max_prix"),
        sum_amount(F.when(is_in_stock, line_amount("stock", "prix"))).alias(
            "stock_value"
        ),
    )


def display_labels(
    products: DataFrame, stores: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return a label for every product, store and sensor, or null if its source text is missing."""
    labels = {
        "produit": products.select("produit_id", product_label("nom")),
        "magasin": stores.select("magasin_id", store_label("ville")),
        "capteur": sensors.select("capteur_id", aisle_label("emplacement")),
    }
    renamed_dfs = {table: df.toDF("entity_id", "label") for table, df in labels.items()}
    return union_tagged("entity", renamed_dfs)


def monthly_top_products(
    sales: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the top products by revenue per store and month, breaking ties by lowest id."""
    group_keys = ["magasin_id", "sale_month"]
    dated_sales = filter_not_null(sales, "magasin_id", "date_achat").withColumn(
        "sale_month", month_of("date_achat")
    )
    lines = filter_not_null(
        explode_sale_lines(dated_sales), "produit_id", "quantite", "prix_unitaire"
    )
    totals = lines.groupBy(*group_keys, "produit_id").agg(
        F.sum("quantite").alias("units"), sum_amount(line_amount()).alias("revenue")
    )
    top_products = top_n_per_key(
        totals, group_keys, [F.desc("revenue"), "produit_id"], top_n
    )
    product_names = products.select("produit_id", F.col("nom").alias("product_name"))
    return top_products.join(product_names, "produit_id", "left").select(
        *group_keys, "rank_no", "produit_id", "product_name", "units", "revenue"
    )


def abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue and classify by cumulative share; ``N`` means revenue <= 0."""
    product_revenue = (
        explode_sale_lines(sales)
        .groupBy("produit_id")
        .agg(F.sum(line_amount()).alias("revenue"))
    )
    catalogue = products.select("produit_id").join(
        product_revenue, "produit_id", "left"
    )
    has_revenue = F.col("revenue") > 0
    revenues, metrics = materialize_with_metrics(
        catalogue.withColumn("revenue", amount_or_zero("revenue")),
        total=sum_amount(F.when(has_revenue, F.col("revenue"))),
    )
    ranked = with_preceding_aggregates(
        revenues,
        [],
        [-F.col("revenue"), "produit_id"],
        totals={"products_before": F.lit(1), "revenue_before": "revenue"},
    )
    preceding_revenue = F.col("revenue_before")
    total_revenue = F.lit(metrics["total"])
    abc_class = F.when(~has_revenue, "N")
    for name, percent in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < total_revenue * percent, name
        )
    return ranked.select(
        "produit_id",
        "revenue",
        (F.col("products_before") + 1).alias("rank_no"),
        F.when(
            has_revenue,
            safe_divide(preceding_revenue + F.col("revenue"), total_revenue),
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def list_price_deviations(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count lines below, at and above list price per product, and sum markdowns and overcharges."""
    lines = skew_join(
        filter_not_null(explode_sale_lines(sales), "prix_unitaire").where(
            F.col("quantite") > 0
        ),
        filter_not_null(products, "prix").select("produit_id", "prix"),
        "produit_id",
        spread_by="sale_id",
        how="inner",
    )
    price_diff = F.col("prix_unitaire") - F.col("prix")
    return lines.groupBy("produit_id", "prix").agg(
        F.count_if(price_diff < 0).alias("lines_below"),
        F.count_if(price_diff == 0).alias("lines_equal"),
        F.count_if(price_diff > 0).alias("lines_above"),
        sum_amount(F.when(price_diff < 0, -price_diff * F.col("quantite"))).alias(
            "markdown"
        ),
        sum_amount(F.when(price_diff > 0, price_diff * F.col("quantite"))).alias(
            "overcharge"
        ),
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Group each product's consecutive selling dates into periods with the same modal price.

    Lines are first aggregated to one price per product and date, so each window partition is
    bounded by the number of dates, regardless of sales volume.
    """
    dated_sales = filter_not_null(sales, "date_achat").withColumn(
        "valid_from", day_of("date_achat")
    )
    lines = filter_not_null(
        explode_sale_lines(dated_sales, "produit_id", "prix_unitaire"), "produit_id"
    )
    prices = lines.where(F.col("prix_unitaire") > 0).withColumnRenamed(
        "prix_unitaire", "price"
    )
    daily_prices = mode_per_key(prices, ["produit_id", "valid_from"], "price")

    product_window = Window.partitionBy("produit_id")
    date_window = product_window.orderBy("valid_from")
    price_changes = daily_prices.withColumns(
        {
            "days_left": F.count("*").over(product_window)
            - F.row_number().over(date_window)
            + 1,
            "changed": ~F.col("price").eqNullSafe(F.lag("price").over(date_window)),
        }
    ).where("changed")
    selling_days = F.col("days_left") - F.lead("days_left", default=0).over(date_window)
    return price_changes.select(
        "produit_id",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
        "price",
        selling_days.cast("int").alias("selling_days"),
    )


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product count, availability, price range and stock value per category."""
    return category_metrics(read_table(spark, data_dir, "produit"))


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardized display labels for products, stores and sensor aisles."""
    return display_labels(
        *read_tables(spark, data_dir, "produit", "magasin", "capteur")
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """List the ``top_n`` products by revenue for each store and month."""
    return monthly_top_products(
        *read_tables(spark, data_dir, "vente", "produit"), top_n
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative share."""
    return abc_classes(*read_tables(spark, data_dir, "vente", "produit"))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with the catalogue, per product, to show markdowns and overcharges."""
    return list_price_deviations(*read_tables(spark, data_dir, "vente", "produit"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from its sales; the catalogue stores only one price."""
    return price_periods(read_table(spark, data_dir, "vente"))
