"""Serialize stored rows to their wire formats, for testing a consumer against real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.messages import CONTACT_SCHEMA, SALES
from comptoir.functions.dict_text import to_dict_text
from comptoir.functions.times import epoch_seconds, iso_text
from comptoir.sources.tables import read_table


def encode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message key and JSON payload of every ingested sale."""
    return SALES.encode(read_table(spark, data_dir, "vente"), "sale_id").select(
        F.col("message_id").alias("sale_id"),
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string").alias("payload"),
    )


def encode_dict_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every contact as a dict string in the ``message`` column."""
    return read_table(spark, data_dir, "contact").withColumn(
        "message", to_dict_text(CONTACT_SCHEMA)
    )


def format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale's timestamp in both message formats: ISO string and epoch seconds."""
    return read_table(spark, data_dir, "vente").select(
        "sale_id",
        iso_text("date_achat").alias("time_text"),
        epoch_seconds("date_achat").alias("epoch_seconds"),
    )
