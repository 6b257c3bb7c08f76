"""Consolidate sales from multiple producers, whose IDs may overlap, into a single ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.messages import SALES
from comptoir.plans.loading.reference import Snapshot
from comptoir.plans.messages.receipts import TICKET_PRODUCER, build_sale_messages
from comptoir.sources.bus import Bus, deduplicate_messages, create_temporary_bus
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import read_tables
from comptoir.streaming.delivery import SALE_PRODUCER
from comptoir.streaming.ingest import Ingest, Route

LOG_PRODUCER = "bus_message"


class LedgerReconciliationError(RuntimeError):
    """Raised when a producer's landed and quarantined rows do not add up to its published count."""


def sales_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return envelopes for landed sales, logged sale messages and receipts, keyed by producer."""
    sales, message_log, *receipt_tables = read_tables(
        spark, data_dir, "vente", "bus_message", "ticket", "ticket_ligne"
    )
    snapshot = Snapshot.of(
        *read_tables(spark, data_dir, "client", "magasin", "produit")
    )
    return {
        SALE_PRODUCER: SALES.encode(sales, "sale_id"),
        LOG_PRODUCER: deduplicate_messages(
            message_log.where(F.col("topic") == SALES.name)
        ),
        TICKET_PRODUCER: build_sale_messages(*receipt_tables, snapshot),
    }


def consolidate(
    spark: SparkSession, feeds: Mapping[str, DataFrame], bus: Bus, folder: str
) -> DataFrame:
    """Publish each producer's full feed to the sales topic and ingest it into ``<folder>/ledger``.

    Return the ledger and quarantine rows after reconciling their combined count with the number
    of messages each producer published. Reruns do not add duplicates.
    """
    published_counts = {
        producer: bus.publish(messages.withColumn("producer", F.lit(producer)))
        for producer, messages in feeds.items()
    }
    ingested_df = Ingest(spark, folder, [Route(SALES, "ledger", rules={})]).catch_up(
        bus.stream(SALES.name)
    )
    ingested_counts = dict(
        ingested_df.where(F.col("producer").isin(*published_counts))
        .groupBy("producer")
        .count()
        .collect()
    )
    if any(
        ingested_counts.get(producer, 0) != count
        for producer, count in published_counts.items()
    ):
        raise LedgerReconciliationError(
            f"sent {published_counts}, but landed or quarantined {ingested_counts}"
        )
    return ingested_df


def consolidate_sales_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three producers' sales through one topic into one ledger and reconcile row counts."""
    feeds = sales_feeds(spark, data_dir)
    folder = new_folder(spark, "ledger")
    return consolidate(spark, feeds, create_temporary_bus(spark), folder).select(
        "producer",
        F.col("message_id").alias("source_id"),
        "status",
        "client_id",
        "magasin_id",
        "date_achat",
        "montant_total",
        F.array_size("details").alias("line_count"),
    )
