"""Publish receipts and sensor readings incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.messages import FOOTFALL, JSON_TOPICS, STOCK, decode_topics
from comptoir.functions.times import timestamp_ntz_literal
from comptoir.operators.combine import union_all
from comptoir.plans.loading.merges import MONTHLY_CUTOFFS
from comptoir.plans.loading.reference import Snapshot
from comptoir.plans.messages.receipts import (
    TICKET_PRODUCER,
    build_sale_messages,
    find_unpublishable_tickets,
)
from comptoir.plans.messages.sensors import READING_PRODUCERS, build_reading_messages
from comptoir.sources.bus import (
    MESSAGE_ID_COLUMNS,
    Bus,
    deduplicate_messages,
    create_temporary_bus,
)
from comptoir.sources.outbox import Outbox
from comptoir.sources.outputs import VersionedTable
from comptoir.sources.scratch import new_folder, scope
from comptoir.sources.tables import read_table, read_tables

WITHHELD_SCHEMA = """
    ticket_id bigint, client_id bigint, magasin_id bigint, date_achat timestamp_ntz,
    reasons string"""


class IncrementalPublisher:
    """Publishes the receipts and readings that no previous run has published.

    State is stored in ``state_dir``, along with the ``withheld`` table. Each version of that table
    lists the tickets that a run could not publish, and why. They are retried on the next run.
    """

    def __init__(self, spark: SparkSession, state_dir: str, bus: Bus):
        self.spark = spark
        self.outbox = Outbox(spark, f"{state_dir}/outbox", bus)
        self.withheld = VersionedTable(spark, f"{state_dir}/withheld", WITHHELD_SCHEMA)

    def run(self, data_dir: str, cutoff: datetime | None = None) -> int:
        """Publish new rows (only those before ``cutoff``, if set); return the acknowledged count."""

        def read_unsent_rows(table: str, id_column: str, time_column: str) -> DataFrame:
            df = read_table(self.spark, data_dir, table)
            eligible = (
                df.where(F.col(time_column) < timestamp_ntz_literal(cutoff))
                if cutoff
                else df
            )
            return self.outbox.unsent(eligible, id_column, producer=table)

        lines, *reference_tables = read_tables(
            self.spark, data_dir, "ticket_ligne", "client", "magasin", "produit"
        )
        tickets = read_unsent_rows(TICKET_PRODUCER, "ticket_id", "date_achat")
        receipt_inputs = tickets, lines, Snapshot.of(*reference_tables)
        with scope():
            self.withheld.commit(
                find_unpublishable_tickets(*receipt_inputs),
                self.withheld.next_version(),
            )
            messages = [build_sale_messages(*receipt_inputs)]
            for topic in (STOCK, FOOTFALL):
                readings = read_unsent_rows(
                    READING_PRODUCERS[topic.name], "reading_id", "received_at"
                )
                messages.append(build_reading_messages(readings, topic))
            return self.outbox.send(union_all(messages))

    def read(self) -> DataFrame:
        """Read this publisher's messages from the bus, each with the run that sent it."""
        runs = self.outbox.runs.history(self.outbox.runs.versions()).select(
            *MESSAGE_ID_COLUMNS, "version"
        )
        decoded = decode_topics(
            deduplicate_messages(self.outbox.bus.read()), JSON_TOPICS
        )
        return decoded.join(runs, list(MESSAGE_ID_COLUMNS)).select(
            "topic",
            F.col("message_id").alias("source_id"),
            (F.col("version") + 1).cast("int").alias("run_no"),
            F.col("msg_key").cast("string"),
            F.coalesce("date_achat", "event_time").alias("event_time"),
            "montant_total",
            F.coalesce("niveau_stock", "nombre_clients").alias("reading_value"),
        )


def publish_new_events(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Publish each receipt and reading once, using one run per cutoff plus a final run."""
    publisher = IncrementalPublisher(
        spark, new_folder(spark, "publisher"), create_temporary_bus(spark)
    )
    for cutoff in (*cutoffs, None):
        publisher.run(data_dir, cutoff)
    return publisher.read()
