"""Message bus backed by Kafka or by a directory of Parquet files.

Both backends read and write ``ENVELOPE_COLUMNS`` and add ``received_at``. Payloads contain no ID,
so the envelope carries the ``producer`` name and a ``message_id`` that only needs to be unique per
producer and topic. The bus generates an ID when it is null. Delivery is at-least-once, and
consumers remove duplicates with :func:`deduplicate_messages`.
"""

import logging
import secrets
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.times import from_instant
from comptoir.sources import files
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import SCHEMAS, stream_files

log = logging.getLogger(__name__)

MESSAGE_ID_COLUMNS = ("producer", "message_id")
ENVELOPE_COLUMNS = (*MESSAGE_ID_COLUMNS, "topic", "msg_key", "msg_value")
MESSAGE_SCHEMA = f"producer string, {SCHEMAS['bus_message']}"

ACK_TIMEOUT = timedelta(seconds=10)
OFFSET_BITS = 47
BATCH_MESSAGES_PER_CORE = 1_000_000


class PublishError(RuntimeError):
    """The bus did not acknowledge a write. Some messages may still have been delivered."""


def with_default_producer(messages: DataFrame) -> DataFrame:
    """Default a null or missing ``producer`` to an empty string, e.g. for raw log messages."""
    producer = (
        F.coalesce("producer", F.lit(""))
        if "producer" in messages.columns
        else F.lit("")
    )
    return messages.withColumn("producer", producer)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by message ID, producer and topic. Payloads are not compared."""
    return with_default_producer(messages).dropDuplicates(
        ["message_id", "producer", "topic"]
    )


class Bus(ABC):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame) -> int:
        """Send each envelope to its topic from the executors and return the acknowledged count."""
        observation = Observation()
        envelopes = with_default_producer(messages).select(*ENVELOPE_COLUMNS)
        observed = envelopes.observe(observation, F.count("*").alias("messages"))
        try:
            self._write(observed)
        except (PySparkException, Py4JJavaError) as exc:
            log.error("publishing to %s failed", self)
            raise PublishError(f"{self} did not confirm the messages") from exc
        log.info("%s confirmed %d messages", self, observation.get["messages"])
        return observation.get["messages"]

    @abstractmethod
    def _write(self, messages: DataFrame) -> None:
        """Write envelopes and return once they are durable."""

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Batch-read all available messages from the given topics (default: all topics)."""

    @abstractmethod
    def stream(self, *topics: str) -> DataFrame:
        """Stream the given topics (default: all topics), starting from the earliest message."""


@dataclass(frozen=True)
class FolderBus(Bus):
    """File-backed bus that stores each topic as a ``topic=NAME`` Parquet partition."""

    spark: SparkSession = field(repr=False)
    path: str

    def _write(self, messages: DataFrame) -> None:
        # XOR with a random mask to avoid ID collisions between separate writes.
        row_id = F.monotonically_increasing_id().bitwiseXOR(secrets.randbits(62))
        enriched = messages.withColumns(
            {
                "message_id": F.coalesce("message_id", -1 - row_id),
                "received_at": from_instant(F.current_timestamp()),
            }
        )
        enriched.write.mode("append").partitionBy("topic").parquet(self.path)

    def read(self, *topics: str) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return self._of_topics(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )

    def stream(self, *topics: str) -> DataFrame:
        files.make_folder(self.spark, self.path)
        # The partition column must come last, in case the stream starts on an empty directory.
        schema = self.read(*topics).drop("topic").schema.add("topic", "string")
        return self._of_topics(stream_files(self.spark, self.path, schema), topics)

    @staticmethod
    def _of_topics(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
        filtered = messages.where(F.col("topic").isin(*topics)) if topics else messages
        return with_default_producer(filtered).select(*ENVELOPE_COLUMNS, "received_at")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert envelopes to Spark's Kafka sink schema, with producer and message ID as headers."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in MESSAGE_ID_COLUMNS
    )
    return messages.select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to envelopes.

    A message with no ID header is identified by its partition and offset, packed into a negative
    number so that it cannot collide with an ID from a header.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matches, 0)["value"].cast("string")

    packed_offset = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        F.coalesce(get_header("producer"), F.lit("")).alias("producer"),
        F.coalesce(get_header("message_id").try_cast("long"), -1 - packed_offset).alias(
            "message_id"
        ),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        from_instant("timestamp").alias("received_at"),
    )


@dataclass(frozen=True)
class KafkaBus(Bus):
    """Kafka-backed bus. Spark must be started with the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession = field(repr=False)
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    ack_timeout: timedelta = ACK_TIMEOUT

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options. The write fails if a send is not acknowledged in time."""
        timeout_ms = self.ack_timeout // timedelta(milliseconds=1)
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            "kafka.delivery.timeout.ms": str(timeout_ms),
            # Kafka requires the request timeout to be shorter than the delivery timeout.
            "kafka.request.timeout.ms": str(timeout_ms // 2),
            **self.options,
        }

    def reader_options(self, *topics: str) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            **(
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": ".+"}
            ),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Sales are keyed by customer, so Kafka partitions can be heavily skewed.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def _write(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def _subscribe(self, reader, topics: tuple[str, ...]) -> DataFrame:
        options = self.reader_options(*topics)
        return from_kafka_records(reader.format("kafka").options(**options).load())

    def read(self, *topics: str) -> DataFrame:
        return self._subscribe(self.spark.read, topics)

    def stream(self, *topics: str) -> DataFrame:
        batch_size = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        return self._subscribe(reader, topics)


def open_bus(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    ack_timeout: timedelta = ACK_TIMEOUT,
) -> Bus:
    """Return a :class:`KafkaBus` for ``kafka://host:port,host:port``, else a :class:`FolderBus`.

    ``options`` and ``ack_timeout`` apply only to Kafka.
    """
    if address.startswith("kafka://"):
        return KafkaBus(
            spark, address.removeprefix("kafka://"), options or {}, ack_timeout
        )
    return FolderBus(spark, address)


def create_temporary_bus(spark: SparkSession) -> Bus:
    """Create an empty file-backed bus that exists for the lifetime of the application."""
    return FolderBus(spark, new_folder(spark, "bus"))
