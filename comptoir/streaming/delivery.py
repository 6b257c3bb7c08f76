"""Pass-through streaming jobs: archive raw messages, and fan out sales to a table and a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.domain.messages import SALES
from comptoir.functions.amounts import sum_count
from comptoir.functions.times import day_of
from comptoir.operators.combine import union_tagged
from comptoir.sources.bus import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_SCHEMA,
    Bus,
    deduplicate_messages,
    create_temporary_bus,
)
from comptoir.sources.outputs import EventTable
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import SCHEMAS, stream_table
from comptoir.streaming.job import StreamJob

SALE_PRODUCER = "vente"

# Topic names matching this pattern are used as partition folder names. All others are hashed.
SAFE_FOLDER_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"


class Archive(StreamJob):
    """Archive each message exactly once, byte for byte, partitioned by topic and arrival date."""

    @property
    def table(self) -> EventTable:
        """The table of archived messages."""
        schema = f"{MESSAGE_SCHEMA}, topic_folder string, arrival_date date"
        partition_by = ["topic_folder", "arrival_date"]
        return EventTable(
            self.spark,
            f"{self.folder}/messages",
            schema,
            MESSAGE_ID_COLUMNS,
            partition_by,
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        topic = F.col("topic")
        folder = F.when(topic.rlike(SAFE_FOLDER_NAME_PATTERN), topic).otherwise(
            F.sha2(topic, 256)
        )
        arrival_date = day_of("received_at")
        records = messages.withColumns(
            {"topic_folder": folder, "arrival_date": arrival_date}
        )
        return self._start(records, self._file)

    def _file(self, messages: DataFrame, batch_id: int) -> None:
        # A redelivered message has a new arrival time, so deduplicate by id within each day.
        self.table.append(deduplicate_messages(messages))

    def read(self) -> DataFrame:
        """Return the message count, byte totals and id range of each archive partition."""
        by_partition = self.table.read().groupBy("topic", "arrival_date")
        return by_partition.agg(
            F.count("*").alias("messages"),
            sum_count(F.length("msg_key")).alias("key_bytes"),
            sum_count(F.length("msg_value")).alias("value_bytes"),
            F.min("message_id").alias("min_message_id"),
            F.max("message_id").alias("max_message_id"),
        )


class FanOut(StreamJob):
    """Write sales to a table exactly once, then publish them to the sales topic at least once.

    The two sinks cannot commit atomically. If the job stops between them, the batch is retried: the
    table write is idempotent, and the topic receives the missing messages.
    """

    def __init__(self, spark: SparkSession, folder: str, bus: Bus, **options):
        super().__init__(spark, folder, **options)
        schema = f"{SCHEMAS['vente']}, arrival_date date"
        self.table = EventTable(
            spark, f"{folder}/sales", schema, ["sale_id"], ["arrival_date"]
        )
        self.bus = bus

    def start(self, sales: DataFrame) -> StreamingQuery:
        return self._start(sales, self._deliver)

    def _deliver(self, sales: DataFrame, batch_id: int) -> None:
        self.table.append(
            sales.withColumn("arrival_date", day_of("received_at")), "received_at"
        )
        self.bus.publish(SALES.encode(sales, "sale_id", SALE_PRODUCER))

    def read(self) -> DataFrame:
        """Reconcile the table with the topic, returning one row per sale."""
        stored = self.table.read().select(
            "sale_id", F.col("montant_total").alias("table_total")
        )
        messages = self.bus.read(SALES.name).where(F.col("producer") == SALE_PRODUCER)
        published = SALES.unpack(messages).select(
            F.col("message_id").alias("sale_id"),
            F.col("msg_key").cast("string"),
            F.col("montant_total").alias("topic_total"),
            F.array_size("details").alias("topic_lines"),
        )
        combined = union_tagged("sink", {"table": stored, "topic": published})
        value_columns = ("msg_key", "table_total", "topic_total", "topic_lines")
        return combined.groupBy("sale_id").agg(
            F.count_if(F.col("sink") == "table").alias("table_copies"),
            F.count_if(F.col("sink") == "topic").alias("topic_copies"),
            *(F.max(name).alias(name) for name in value_columns),
        )


def stream_archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw messages by topic and day, exactly once, so that a feed can be replayed."""
    job = Archive(spark, new_folder(spark, "archive"))
    return job.catch_up(stream_table(spark, data_dir, "bus_message"))


def stream_fan_out_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the sales stream to a table and a keyed topic, then reconcile the two sinks."""
    job = FanOut(spark, new_folder(spark, "fan-out"), create_temporary_bus(spark))
    return job.catch_up(stream_table(spark, data_dir, "vente"))
