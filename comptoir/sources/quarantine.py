"""Dead-letter storage that preserves the raw bytes of rejected messages for replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.times import EPOCH, day_of
from comptoir.operators.rules import Rules, broken_rules
from comptoir.sources.bus import MESSAGE_ID_COLUMNS, MESSAGE_SCHEMA
from comptoir.sources.outputs import EventTable, KeyedTable

LANDED = "landed"
INVALID = "invalid"
UNREADABLE = "unreadable"


def classify_messages(decoded_df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``status`` to decoded messages and set ``reason`` to the failed rules of invalid ones.

    Raw bytes are kept only for messages that will be quarantined.
    """
    is_unreadable = F.col("reason").isNotNull()
    is_invalid = F.col("_broken").isNotNull()
    checked_df = decoded_df.withColumn("_broken", broken_rules(rules))
    return checked_df.withColumns(
        {
            "status": F.when(is_unreadable, UNREADABLE)
            .when(is_invalid, INVALID)
            .otherwise(LANDED),
            "reason": F.coalesce("reason", "_broken"),
            "msg_key": F.when(is_unreadable | is_invalid, F.col("msg_key")),
            "msg_value": F.when(is_unreadable | is_invalid, F.col("msg_value")),
        }
    ).drop("_broken")


def filter_valid_messages(classified_df: DataFrame) -> DataFrame:
    """Return messages that were decoded successfully and pass all validation rules."""
    return classified_df.where(F.col("status") == LANDED)


class Quarantine:
    """A deduplicated store of rejected messages with their status and reason.

    Messages are partitioned by topic and event date, using 1970-01-01 when the date is unknown.
    Review results go to a separate table, so stored messages are immutable.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{MESSAGE_SCHEMA}, status string, reason string, event_date date"
        self._table = EventTable(
            spark, path, schema, MESSAGE_ID_COLUMNS, ["topic", "event_date"]
        )
        schema = "producer string, message_id bigint, topic string, status string, reason string"
        self._reviews = KeyedTable(
            spark, f"{path}/_reviews", schema, [*MESSAGE_ID_COLUMNS, "topic"]
        )

    def add(self, classified_df: DataFrame, time_col: str | None = None) -> None:
        """Store messages rejected by :func:`classify_messages`. ``time_col`` is the event time."""
        event_date = F.coalesce(day_of(time_col or F.lit(None)), F.lit(EPOCH))
        rejected_df = classified_df.where(F.col("status") != LANDED)
        self._table.append(rejected_df.withColumn("event_date", event_date), time_col)

    def review(self, classified_df: DataFrame) -> None:
        """Record a new status for stored messages, releasing those marked ``LANDED``."""
        self._reviews.commit(classified_df, self._reviews.next_version())

    def history(self) -> DataFrame:
        """Return every message ever quarantined, with its current status and reason."""
        rejected_df = self._table.read().drop("event_date")
        if not self._reviews.versions():
            return rejected_df
        outcome = F.struct("status", "reason")
        reviews_df = self._reviews.read().select(
            *self._reviews.key, outcome.alias("review")
        )
        latest_outcome = F.coalesce("review", outcome)
        joined_df = rejected_df.join(reviews_df, self._reviews.key, "left")
        updates = {name: latest_outcome[name] for name in ("status", "reason")}
        return joined_df.withColumns(updates).select(rejected_df.columns)

    def read(self) -> DataFrame:
        """Return messages that are still quarantined."""
        return self.history().where(F.col("status") != LANDED)
