"""Transform stock readings and footfall counts into tagged sensor messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import as_sensor_readings, filter_not_null
from comptoir.domain.messages import FOOTFALL, STOCK, JsonTopic
from comptoir.operators.combine import union_all
from comptoir.sources.bus import Bus, create_temporary_bus
from comptoir.sources.tables import read_table, read_tables

READING_PRODUCERS = {STOCK.name: "releve_stock", FOOTFALL.name: "frequentation"}


def build_sensor_events(readings: DataFrame, topic: JsonTopic) -> DataFrame:
    """Deduplicate readings with an event time and add topic metadata. Values are not validated."""
    return topic.stamp(
        filter_not_null(readings, "event_time").drop("received_at").distinct()
    )


def build_reading_messages(readings: DataFrame, topic: JsonTopic) -> DataFrame:
    """Encode readings as message envelopes for the given topic."""
    return topic.encode(
        build_sensor_events(readings, topic),
        "reading_id",
        READING_PRODUCERS[topic.name],
    )


def publish_readings(stock: DataFrame, footfall: DataFrame, bus: Bus) -> int:
    """Publish stock and footfall to their topics in one write; return the acknowledged count."""
    return bus.publish(
        build_reading_messages(stock, STOCK).union(
            build_reading_messages(footfall, FOOTFALL)
        )
    )


def read_published_readings(bus: Bus) -> DataFrame:
    """Read both sensor topics, returning each raw payload with its parsed fields."""
    events = union_all(
        as_sensor_readings(topic.unpack(bus.read(topic.name)))
        for topic in (STOCK, FOOTFALL)
    )
    return events.select(
        "topic",
        F.col("message_id").alias("reading_id"),
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string").alias("payload"),
        F.col("type").alias("event_type"),
        F.col("metadata.source").alias("sender"),
        "device_id",
        "produit_id",
        "magasin_id",
        "reading_value",
        F.col("timestamp").alias("time_text"),
        F.col("metadata.timestamp").alias("epoch_seconds"),
    )


def _flatten_events(events: DataFrame) -> DataFrame:
    metadata = {
        "sender": F.col("metadata.source"),
        "epoch_seconds": F.col("metadata.timestamp"),
    }
    return (
        events.withColumnRenamed("type", "event_type")
        .withColumns(metadata)
        .drop("metadata")
    )


def publish_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stock readings and footfall counts, unkeyed, to their topics and read them back."""
    bus = create_temporary_bus(spark)
    publish_readings(
        *read_tables(spark, data_dir, "releve_stock", "frequentation"), bus
    )
    return read_published_readings(bus)


def stock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stock events built from the readings, without publishing them."""
    return _flatten_events(
        build_sensor_events(read_table(spark, data_dir, "releve_stock"), STOCK)
    )


def footfall_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the footfall events built from the counts, without publishing them."""
    return _flatten_events(
        build_sensor_events(read_table(spark, data_dir, "frequentation"), FOOTFALL)
    )
