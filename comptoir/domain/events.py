"""Shared transformations for sales and sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.domain.values import HEAD_COUNT_RANGE, SHELF_KEY, STOCK_RANGE


def explode_sale_lines(sales: DataFrame, *fields: str) -> DataFrame:
    """Return one row per line item, with the sale columns, a 1-based ``line_no`` and item fields.

    Spark cannot apply nested column pruning when several fields of an exploded struct are used,
    so pass the required ``fields`` to avoid scanning the rest. A null array element produces a
    line item whose fields are all null.
    """
    details = F.col("details")
    if fields:
        details = F.arrays_zip(*(details[name].alias(name) for name in fields))
    lines = sales.select("*", F.posexplode(details).alias("_index", "_line"))
    sale_columns = (name for name in sales.columns if name != "details")
    return lines.select(
        *sale_columns, (F.col("_index") + 1).alias("line_no"), "_line.*"
    )


def baskets(sales: DataFrame) -> DataFrame:
    """Return each sale's sorted, distinct product IDs as ``items``, dropping sales with none."""
    product_ids = F.col("details.produit_id")
    items = F.sort_array(F.array_distinct(F.array_compact(product_ids)))
    non_empty_sales = sales.where(F.array_max(product_ids).isNotNull())
    return non_empty_sales.select(
        F.col("sale_id").alias("basket_id"), items.alias("items")
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df


def filter_valid_stock_readings(readings: DataFrame) -> DataFrame:
    """Keep stock readings with a shelf key, an event time and an in-range stock level."""
    in_range = F.col("niveau_stock").between(*STOCK_RANGE)
    return filter_not_null(readings, *SHELF_KEY, "event_time").where(in_range)


def deduplicate_stock_readings(readings: DataFrame) -> DataFrame:
    """Return the stock level of the valid reading with the highest ID per shelf and event time."""
    level = F.max_by("niveau_stock", "reading_id").alias("niveau_stock")
    return (
        filter_valid_stock_readings(readings)
        .groupBy(*SHELF_KEY, "event_time")
        .agg(level)
    )


def filter_valid_head_counts(readings: DataFrame) -> DataFrame:
    """Keep camera readings with a camera ID, an event time and an in-range head count."""
    in_range = F.col("nombre_clients").between(*HEAD_COUNT_RANGE)
    return filter_not_null(readings, "camera_id", "event_time").where(in_range)


def deduplicate_head_counts(readings: DataFrame) -> DataFrame:
    """Return valid camera readings with duplicates removed."""
    columns = ("reading_id", "camera_id", "nombre_clients", "event_time")
    return filter_valid_head_counts(readings).select(*columns).distinct()


def as_sensor_readings(readings: DataFrame) -> DataFrame:
    """Rename stock or head count columns to the shared ``device_id`` and ``reading_value``."""
    return readings.withColumnsRenamed(
        {
            "capteur_id": "device_id",
            "camera_id": "device_id",
            "niveau_stock": "reading_value",
            "nombre_clients": "reading_value",
        }
    )


def get_in_stock_products(products: DataFrame) -> DataFrame:
    """Return the ID and price of each in-stock product."""
    return products.where(F.col("stock") > 0).select("produit_id", "prix")


def to_contacts(customers: DataFrame) -> DataFrame:
    """Project customers onto the contact schema."""
    return customers.select("client_id", "email", F.col("nom").alias("name"))
