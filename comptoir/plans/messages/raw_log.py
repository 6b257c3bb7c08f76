"""Jobs on the raw bus log: backfill typed events, monitor topics and replay messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.messages import JSON_TOPICS, SALES, TOPIC_NAMES, decode_topics
from comptoir.functions.amounts import zero_if_null, sum_count
from comptoir.functions.json_text import message_key, try_decode_utf8
from comptoir.functions.times import day_of
from comptoir.sources.bus import Bus, deduplicate_messages, create_temporary_bus
from comptoir.sources.quarantine import classify_messages
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import read_table


def backfill_events(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write events to ``<output_dir>/table=<topic>``, and unreadable ones to ``table=quarantine``.

    The log is read once and all partitions are written together to a new directory. Business rules
    are not validated. Returns one row per message, read back from the output.
    """
    deduplicated = deduplicate_messages(messages).withColumn(
        "value_bytes", F.length("msg_value").cast("long")
    )
    classified = classify_messages(decode_topics(deduplicated, JSON_TOPICS), {})
    target_table = F.when(F.isnull("reason"), F.col("topic")).otherwise("quarantine")
    classified.withColumn("table", target_table).write.partitionBy("table").parquet(
        output_dir
    )

    written = messages.sparkSession.read.schema(classified.schema).parquet(output_dir)
    return written.select(
        "message_id",
        "topic",
        F.col("reason").isNull().alias("readable"),
        F.coalesce("date_achat", "event_time").alias("event_time"),
        "client_id",
        "magasin_id",
        "produit_id",
        F.coalesce("capteur_id", "camera_id").alias("device_id"),
        "montant_total",
        F.array_size("details").alias("line_count"),
        F.coalesce("niveau_stock", "nombre_clients").alias("reading_value"),
        F.col("metadata.timestamp").alias("epoch_seconds"),
        "value_bytes",
    )


def daily_topic_metrics(messages: DataFrame) -> DataFrame:
    """Compute volume, redeliveries, sizes and key skew per topic and arrival date, without decoding."""
    group_keys = ("topic", "arrival_date")
    per_message = messages.groupBy(
        "message_id",
        "topic",
        day_of("received_at").alias("arrival_date"),
        "msg_key",
        zero_if_null(F.length("msg_value")).cast("long").alias("value_bytes"),
    ).agg(F.count("*").alias("deliveries"))
    per_key = per_message.groupBy(*group_keys, "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        F.count_if(F.col("value_bytes") == 0).alias("empty_values"),
        F.max("value_bytes").alias("max_value_bytes"),
    )
    keyed_messages = F.when(F.col("msg_key").isNotNull(), F.col("messages"))
    return per_key.groupBy(*group_keys).agg(
        F.sum("messages").alias("messages"),
        F.sum("redeliveries").alias("redeliveries"),
        F.sum("empty_values").alias("empty_values"),
        F.max("max_value_bytes").alias("max_value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        zero_if_null(F.max(keyed_messages)).alias("top_key_messages"),
    )


def find_sale_key_mismatches(messages: DataFrame) -> DataFrame:
    """Return the readable sale messages whose key does not match their customer id.

    Redeliveries are deduplicated after filtering, so only the few mismatches are shuffled.
    """
    key = F.col("msg_key")
    is_mismatch = F.isnull("reason") & ~key.eqNullSafe(message_key("client_id"))
    return (
        SALES.decode(messages)
        .where(is_mismatch)
        .select(
            "message_id",
            "client_id",
            F.when(key.isNull(), "missing").otherwise("wrong").alias("fault"),
            try_decode_utf8(key).alias("msg_key"),
        )
        .distinct()
    )


def republish(messages: DataFrame, bus: Bus, topics: Sequence[str] = ()) -> int:
    """Replay deduplicated messages to their original topics; return the acknowledged count.

    Ids and bytes are preserved, so a consumer ingests only the messages it does not have yet.
    If ``topics`` is empty, all topics are replayed.
    """
    selected = messages.where(F.col("topic").isin(*topics)) if topics else messages
    return bus.publish(deduplicate_messages(selected))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill typed events from the log of the JSON topics, quarantining unreadable messages."""
    output_dir = f"{new_folder(spark, 'events')}/tables"
    return backfill_events(read_table(spark, data_dir, "bus_message"), output_dir)


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each topic per day: volume, redeliveries, empty messages, sizes and key skew."""
    return daily_topic_metrics(read_table(spark, data_dir, "bus_message"))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale messages not keyed by their customer, which the bus may deliver out of order."""
    return find_sale_key_mismatches(read_table(spark, data_dir, "bus_message"))


def republish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four topics on an empty bus from the raw log and return per-topic metrics."""
    bus = create_temporary_bus(spark)
    republish(read_table(spark, data_dir, "bus_message"), bus, TOPIC_NAMES)
    by_topic = bus.read(*TOPIC_NAMES).groupBy("topic")
    return by_topic.agg(
        F.count("*").alias("messages"),
        F.count("msg_key").alias("keyed_messages"),
        sum_count(F.length("msg_value")).alias("value_bytes"),
    )
