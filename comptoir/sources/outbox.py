"""Outbox for incremental publishing without dropping rows or repeating confirmed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.sources import files
from comptoir.sources.bus import Bus
from comptoir.sources.outputs import VersionedTable

SCHEMA = (
    "producer string, message_id bigint, topic string, msg_key binary, msg_value binary"
)


class Outbox:
    """Persists each run's messages before publishing and marks the run once it is confirmed.

    Unconfirmed runs are republished from storage, so a retried message is identical even if its
    source has since changed. New rows are detected by ID lookup, so IDs need not be monotonic.
    """

    def __init__(self, spark: SparkSession, folder: str, bus: Bus):
        self.spark, self.bus = spark, bus
        self.runs = VersionedTable(spark, f"{folder}/messages", SCHEMA)
        self._marks = f"{folder}/confirmed"

    def unsent(self, df: DataFrame, id_col: str, producer: str) -> DataFrame:
        """Return rows whose ``id_col`` matches no message ID stored for ``producer``."""
        stored_df = self.runs.read().where(F.col("producer") == producer)
        return df.join(
            stored_df.select(F.col("message_id").alias(id_col)), id_col, "left_anti"
        )

    def send(self, messages: DataFrame) -> int:
        """Commit a new run, publish all unconfirmed runs and return the published message count."""
        self.runs.commit(messages, self.runs.next_version())
        confirmed = set(
            map(int, files.partition_values(self.spark, self._marks, "version"))
        )
        count = 0
        for version in self.runs.versions():
            if version not in confirmed:
                count += self.bus.publish(self.runs.history([version]))
                files.make_folder(self.spark, f"{self._marks}/version={version}")
        return count
