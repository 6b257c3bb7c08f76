"""End-to-end pipeline: load reference data, publish receipts, consume them and report revenue."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.domain.messages import SALES
from comptoir.plans.loading.reference import Snapshot
from comptoir.plans.messages.receipts import TICKET_PRODUCER, build_sale_messages
from comptoir.plans.sales.revenue import revenue_by_store_and_payment
from comptoir.sources.bus import Bus, create_temporary_bus
from comptoir.sources.database import Database, scratch_database
from comptoir.sources.outbox import Outbox
from comptoir.sources.outputs import VersionedTable
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import SCHEMAS, read_reference_tables, read_tables
from comptoir.streaming.ingest import Ingest, Route


def run_pipeline(
    spark: SparkSession, data_dir: str, database: Database, bus: Bus, folder: str
) -> DataFrame:
    """Run the load, publish, consume and report steps in order, stopping at the first failure.

    A rerun skips a completed load and publishes only new tickets. An interrupted publish is
    retried, and the consumer drops tickets it has already ingested.
    Each run commits a new version to the ``<folder>/takings`` table and returns its rows.
    """
    tables = read_reference_tables(spark, data_dir)
    is_loaded = all(
        database.has_table(name) and database.count(name) == df.count()
        for name, df in tables.items()
    )
    if not is_loaded:
        database.load(tables)

    outbox = Outbox(spark, f"{folder}/outbox", bus)
    tickets, lines = read_tables(spark, data_dir, "ticket", "ticket_ligne")
    new_tickets = outbox.unsent(tickets, "ticket_id", TICKET_PRODUCER)
    outbox.send(build_sale_messages(new_tickets, lines, Snapshot.scan(database)))

    consumer = Ingest(spark, folder, [Route(SALES, "sales", rules={})])
    consumer.start(bus.stream(SALES.name)).awaitTermination()

    report = revenue_by_store_and_payment(
        consumer.tables["sales"].read(), database.read("magasin", SCHEMAS["magasin"])
    )
    report_table = VersionedTable(spark, f"{folder}/takings", report.schema.toDDL())
    version = report_table.next_version()
    report_table.commit(report, version)
    return report_table.history([version]).drop("version")


def retail_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reference data, publish receipts as sales, consume them and report store revenue."""
    with scratch_database(spark) as database:
        return run_pipeline(
            spark,
            data_dir,
            database,
            create_temporary_bus(spark),
            new_folder(spark, "chain"),
        )
