"""Samples for review and random assignments for experiments."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.domain.events import as_sensor_readings, get_in_stock_products
from comptoir.domain.messages import FOOTFALL, STOCK
from comptoir.domain.values import SEED
from comptoir.operators.combine import union_tagged
from comptoir.operators.sampling import (
    assign_random_choice,
    assign_weighted_label,
    draw_per_group,
    thin,
)
from comptoir.sources.tables import read_table, read_tables

# Fraction of events to keep when downsampling, by sensor event type.
SAMPLE_RATES = {STOCK.type_tag: 0.3, FOOTFALL.type_tag: 0.2}
TRIAL_WEIGHTS = {"A": 3, "B": 1, "C": 1}


def sample_per_group(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Reproducibly sample up to ``size`` sales per customer, uniformly and without replacement."""
    sampled = draw_per_group(
        read_table(spark, data_dir, "vente"), "client_id", "sale_id", size, seed
    )
    return sampled.select("client_id", "draw_no", "sale_id", "group_size")


def sample_by_rate(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Reproducibly downsample sensor feeds to 30% of stock readings and 20% of footfall counts."""
    stock_readings, footfall = read_tables(
        spark, data_dir, "releve_stock", "frequentation"
    )
    feeds = {
        STOCK.type_tag: as_sensor_readings(stock_readings),
        FOOTFALL.type_tag: as_sensor_readings(footfall),
    }
    sampled = thin(
        union_tagged("event_type", feeds),
        "event_type",
        SAMPLE_RATES,
        "reading_id",
        seed,
    )
    return sampled.select(
        "event_type", "reading_id", "event_time", "reading_value"
    ).distinct()


def assign_weighted(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Reproducibly assign customers to three experiment groups with weights 3:1:1."""
    customers = read_table(spark, data_dir, "client").select("client_id")
    return assign_weighted_label(customers, TRIAL_WEIGHTS, "client_id", seed)


def assign_from_table(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each customer one uniformly sampled in-stock product, e.g. for a voucher."""
    customers, products = read_tables(spark, data_dir, "client", "produit")
    customer_ids = customers.select("client_id")
    return assign_random_choice(
        customer_ids, "client_id", get_in_stock_products(products), "produit_id", seed
    )
