"""Row-level sales processing: flattening, enrichment, previews, throughput and arrival lag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import explode_sale_lines
from comptoir.functions.amounts import AMOUNT_TYPE, line_amount, safe_divide
from comptoir.functions.times import seconds_between
from comptoir.operators.combine import union_tagged
from comptoir.operators.ordered import with_row_number
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import new_folder, write_table
from comptoir.sources.tables import read_table, read_tables

SALE_COLUMNS = ("sale_id", "client_id", "magasin_id", "date_achat", "montant_total")

# Inclusive upper bound of each lag band, in seconds.
LAG_BANDS = {"minute": 60, "ten_minutes": 600, "hour": 3_600, "day": 86_400}


def with_customer_and_store(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, sale_id: str = "sale_id"
) -> DataFrame:
    """Enrich sales with customer and store attributes, without dropping or duplicating rows."""
    customers = customers.select(
        "client_id",
        F.lit(True).alias("client_found"),
        F.col("nom").alias("client_nom"),
        "sexe",
        F.col("ville").alias("client_ville"),
    )
    stores = stores.select(
        "magasin_id",
        F.lit(True).alias("store_found"),
        F.col("nom").alias("store_name"),
        F.col("ville").alias("store_ville"),
        "region",
    )
    enriched = skew_join(sales, customers, "client_id", spread_by=sale_id)
    enriched = skew_join(
        enriched, stores, "magasin_id", spread_by=sale_id, sample_from=sales
    )
    columns = (*sales.columns, *customers.columns[1:], *stores.columns[1:])
    return enriched.select(*columns).fillna(False, ["client_found", "store_found"])


def get_latest_sales(sales: DataFrame, limit: int) -> DataFrame:
    """Return the latest received sales, numbered from 1. Each task emits at most ``limit`` rows."""
    columns = (*SALE_COLUMNS, "mode_paiement")
    latest_sales = sales.orderBy(F.desc("received_at"), F.desc("sale_id")).limit(limit)
    sorted_sales = F.sort_array(
        F.collect_list(F.struct("received_at", *columns)), asc=False
    )
    return (
        latest_sales.agg(sorted_sales.alias("sales"))
        .select(F.posexplode("sales").alias("index", "sale"))
        .select((F.col("index") + 1).alias("row_no"), "sale.*")
        .select("row_no", *columns, "received_at")
    )


def throughput_milestones(sales: DataFrame, every_n: int) -> DataFrame:
    """Return the running count and mean rate since the first arrival, every ``every_n`` sales."""
    arrivals = sales.select("sale_id", "received_at")
    numbered = with_row_number(arrivals, ["received_at", "sale_id"], "running_count")
    elapsed = seconds_between(
        arrivals.select(F.min("received_at")).scalar(), "received_at"
    )
    return (
        numbered.where(F.col("running_count") % every_n == 0)
        .select(
            "running_count", "sale_id", "received_at", elapsed.alias("elapsed_seconds")
        )
        .withColumn("sales_per_second", safe_divide("running_count", "elapsed_seconds"))
    )


def count_by_lag_band(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count events per feed and arrival lag band (``received_at`` minus ``event_time``)."""
    lag = F.col("lag")
    band = F.when(lag.isNull(), "unknown").when(lag < 0, "early")
    for name, max_seconds in LAG_BANDS.items():
        band = band.when(lag <= max_seconds, name)
    band_counts = (
        union_tagged("table_name", feeds)
        .withColumn("lag", seconds_between("event_time", "received_at"))
        .groupBy("table_name", band.otherwise("later").alias("band"))
        .agg(F.count("*").alias("events"))
    )
    feed_total = F.sum("events").over(Window.partitionBy("table_name"))
    return band_counts.withColumn("share", safe_divide("events", feed_total))


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten sales into one row per basket line, with its position and amount."""
    return explode_sale_lines(read_table(spark, data_dir, "vente")).select(
        "sale_id",
        "line_no",
        "magasin_id",
        "date_achat",
        "produit_id",
        "quantite",
        "prix_unitaire",
        line_amount().cast(AMOUNT_TYPE).alias("line_amount"),
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reporting table of all sales with their customer and store attributes."""
    sales, customers, stores = read_tables(
        spark, data_dir, "vente", "client", "magasin"
    )
    enriched = with_customer_and_store(sales.select(*SALE_COLUMNS), customers, stores)
    return write_table(enriched, f"{new_folder(spark, 'reporting')}/sales")


def preview_sales(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Show the most recently received sales, in a deterministic order."""
    return get_latest_sales(read_table(spark, data_dir, "vente"), limit)


def running_throughput(
    spark: SparkSession, data_dir: str, every_n: int = 100
) -> DataFrame:
    """Report the running count and mean rate since the start, every ``every_n`` received sales."""
    return throughput_milestones(read_table(spark, data_dir, "vente"), every_n)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's arrival lag distribution, to help choose streaming watermarks."""
    sales = read_table(spark, data_dir, "vente")
    feeds = {
        "vente": sales.select(F.col("date_achat").alias("event_time"), "received_at")
    }
    for name in ("releve_stock", "frequentation"):
        readings = read_table(spark, data_dir, name)
        feeds[name] = readings.select(
            "reading_id", "event_time", "received_at"
        ).distinct()
    return count_by_lag_band(feeds)
