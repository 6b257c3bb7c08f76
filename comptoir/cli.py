"""Command-line interface: ``python -m comptoir COMMAND``. Exits 0 on success and 1 on failure."""

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from comptoir.domain.messages import CONTACT_TOPIC, STOCK
from comptoir.domain.rules import Limits
from comptoir.domain.values import PERIOD_END
from comptoir.jobs import JOBS
from comptoir.plans.loading.contacts import deliver_contacts, reconcile_contacts
from comptoir.plans.loading.export import export_tables, profile_columns
from comptoir.plans.loading.merges import (
    CustomerDirectory,
    DailyRevenue,
    ShelfStockLevels,
)
from comptoir.plans.loading.reference import Snapshot, validate_and_load
from comptoir.plans.messages.incremental import IncrementalPublisher
from comptoir.plans.messages.raw_log import republish
from comptoir.plans.messages.receipts import publish_receipts
from comptoir.plans.messages.sensors import publish_readings
from comptoir.plans.upkeep.compaction import SalesTable
from comptoir.plans.upkeep.erasure import CustomerRecords
from comptoir.session import build_session
from comptoir.sources.bus import ACK_TIMEOUT, Bus, open_bus
from comptoir.sources.database import CONNECTIONS, Database, open_database
from comptoir.sources.tables import (
    read_reference_tables,
    read_table,
    read_tables,
    stream_table,
)
from comptoir.streaming import aggregates, alerts, trending
from comptoir.streaming.delivery import Archive, FanOut
from comptoir.streaming.end_to_end import run_pipeline
from comptoir.streaming.ingest import Ingest, Route, sale_route, sensor_routes
from comptoir.streaming.ledger import consolidate, sales_feeds

log = logging.getLogger("comptoir")

# Read credentials from environment variables to keep them out of the process list.
CREDENTIALS = {"user": "COMPTOIR_DB_USER", "password": "COMPTOIR_DB_PASSWORD"}

OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--database": {
        "required": True,
        "help": "a jdbc: URL, or a folder that stands in for one",
    },
    "--snapshot-from": {
        "help": "database of the customers, stores and prices (default: --data)"
    },
    "--bus": {
        "required": True,
        "help": "kafka://HOST:PORT,..., or a folder that stands in for it",
    },
    "--bus-option": {
        "action": "append",
        "default": [],
        "help": "NAME=VALUE for Kafka; repeatable",
    },
    "--ack-timeout": {
        "type": float,
        "default": ACK_TIMEOUT.total_seconds(),
        "help": "seconds within which Kafka must acknowledge a message (default: %(default)s)",
    },
    "--jdbc-class": {
        "help": "class that implements JDBC for the database (default: by the URL)"
    },
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "most connections per table",
    },
    "--limits": {
        "type": lambda text: Limits(**json.loads(text)),
        "default": Limits(),
        "help": 'changes to the rules, such as {"max_lines": null, "max_level": 255}',
    },
    "--replay": {
        "action": "store_true",
        "help": "take the quarantine as input instead of the bus",
    },
    "--signed-up-before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a date",
    },
    "--absent-since": {"type": date.fromisoformat, "required": True, "help": "a date"},
    "--target": {"required": True, "help": "folder of the tables that the job writes"},
    "--archive": {"required": True, "help": "the target of the archive command"},
    "--since": {
        "type": date.fromisoformat,
        "help": "first arrival date (default: all)",
    },
    "--checkpoint": {
        "help": "folder of the restart state (default: inside the target)"
    },
    "--every": {
        "help": "keep running at this interval, such as '30 seconds' (default: catch up)"
    },
    "--backfill": {
        "action": "store_true",
        "help": "replay stored tables in order, then finish",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": PERIOD_END,
        "help": "date of the age check",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "leave what came from this time on",
    },
    "--output": {
        "help": "write the result to this new Parquet folder (default: show it)"
    },
}

# Maps each streaming monitor to its job class and source tables.
MONITORS = {
    "sales-rate": (aggregates.SalesRate, ["vente"]),
    "trending-products": (trending.TrendingProducts, ["vente"]),
    "customer-visits": (aggregates.CustomerVisits, ["vente"]),
    "latest-stock": (aggregates.LatestStock, ["releve_stock"]),
    "store-footfall": (aggregates.StoreFootfall, ["frequentation"]),
    "low-stock": (alerts.LowStockAlerts, ["releve_stock"]),
    "card-sharing": (alerts.CardSharingAlerts, ["vente"]),
    "sales-after-stockout": (alerts.SalesAfterStockout, ["releve_stock", "vente"]),
}


def _open_database(
    spark: SparkSession, args: Namespace, address: str | None = None
) -> Database:
    props = {
        name: os.environ[key] for name, key in CREDENTIALS.items() if key in os.environ
    }
    props |= {"driver": args.jdbc_class} if args.jdbc_class else {}
    return open_database(spark, address or args.database, props, args.connections)


def _open_bus(spark: SparkSession, args: Namespace) -> Bus:
    options = dict(option.split("=", 1) for option in args.bus_option)
    return open_bus(spark, args.bus, options, timedelta(seconds=args.ack_timeout))


def _stream_options(args: Namespace) -> dict:
    return {"checkpoint": args.checkpoint, "every": args.every}


def load_reference(spark: SparkSession, args: Namespace) -> None:
    """Load the five reference tables in a single commit and write rejected rows to the target."""
    tables = read_reference_tables(spark, args.data)
    validate_and_load(
        tables, _open_database(spark, args), args.target, args.as_of
    ).show()


def load_new_ids(spark: SparkSession, args: Namespace) -> None:
    """Load the five reference tables with database-generated IDs, skipping validation."""
    _open_database(spark, args).load_generating_ids(
        read_reference_tables(spark, args.data)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all database tables to the target and write a column profile to _profile."""
    if exported_tables := export_tables(_open_database(spark, args), args.target):
        profile_columns(exported_tables).write.parquet(f"{args.target}/_profile")


def publish_new(spark: SparkSession, args: Namespace) -> None:
    """Publish receipts and readings not yet sent by a previous run with the same target."""
    IncrementalPublisher(spark, args.target, _open_bus(spark, args)).run(
        args.data, args.cutoff
    )


def publish_sales(spark: SparkSession, args: Namespace) -> None:
    """Price point-of-sale receipts and publish them as sales events."""
    if args.snapshot_from:
        snapshot = Snapshot.scan(_open_database(spark, args, args.snapshot_from))
    else:
        snapshot = Snapshot.of(
            *read_tables(spark, args.data, "client", "magasin", "produit")
        )
    receipt_dfs = read_tables(spark, args.data, "ticket", "ticket_ligne")
    publish_receipts(*receipt_dfs, snapshot, _open_bus(spark, args))


def publish_sensors(spark: SparkSession, args: Namespace) -> None:
    """Publish stock readings and head counts to their topics."""
    sensor_dfs = read_tables(spark, args.data, "releve_stock", "frequentation")
    publish_readings(*sensor_dfs, _open_bus(spark, args))


def publish_contacts(spark: SparkSession, args: Namespace) -> None:
    """Append contacts to the database, publish them and show a reconciliation of both sinks."""
    database = _open_database(spark, args)
    bus = _open_bus(spark, args)
    deliver_contacts(read_table(spark, args.data, "contact"), database, bus)
    reconcile_contacts(database, bus).show()


def _run_ingestion(
    spark: SparkSession, args: Namespace, routes: Sequence[Route]
) -> None:
    job = Ingest(spark, args.target, routes, **_stream_options(args))
    if args.replay:
        job.replay_quarantine()
    else:
        topics = (route.topic.name for route in routes)
        job.start(_open_bus(spark, args).stream(*topics)).awaitTermination()


def ingest_sales(spark: SparkSession, args: Namespace) -> None:
    """Validate and enrich events from the sales topic and write them to a table."""
    route = sale_route(*read_tables(spark, args.data, "client", "magasin"), args.limits)
    _run_ingestion(spark, args, [route])


def ingest_sensors(spark: SparkSession, args: Namespace) -> None:
    """Ingest the stock and footfall topics into their tables."""
    _run_ingestion(
        spark, args, sensor_routes(read_table(spark, args.data, "camera"), args.limits)
    )


def consolidate_sales(spark: SparkSession, args: Namespace) -> None:
    """Consolidate sales from three producers into a ledger via one topic, then reconcile it."""
    consolidate(
        spark, sales_feeds(spark, args.data), _open_bus(spark, args), args.target
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive raw messages from all topics."""
    messages = _open_bus(spark, args).stream()
    Archive(spark, args.target, **_stream_options(args)).start(
        messages
    ).awaitTermination()


def replay_archive(spark: SparkSession, args: Namespace) -> None:
    """Republish archived messages to rebuild a topic or backfill a new consumer."""
    messages = Archive(spark, args.archive).table.read()
    if args.since:
        messages = messages.where(messages.arrival_date >= args.since)
    republish(messages, _open_bus(spark, args))


def fan_out(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming sales files to both a table and the sales topic."""
    job = FanOut(spark, args.target, _open_bus(spark, args), **_stream_options(args))
    job.start(stream_table(spark, args.data, "vente")).awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming aggregation or alert on tables whose files are written in arrival order."""
    job_class, tables = MONITORS[args.name]
    options = _stream_options(args)
    if job_class is aggregates.StoreFootfall:
        options["cameras"] = read_table(spark, args.data, "camera")
    job = job_class(spark, args.target, **options)
    if args.backfill:
        job.backfill(*read_tables(spark, args.data, *tables))
    else:
        job.start(
            *(stream_table(spark, args.data, table) for table in tables)
        ).awaitTermination()


def merge_contacts(spark: SparkSession, args: Namespace) -> None:
    """Merge updates from the contact topic into the customer directory."""
    target = CustomerDirectory(spark, args.target)
    target.start(read_table(spark, args.data, "client"))
    target.merge(_open_bus(spark, args).read(CONTACT_TOPIC))


def merge_stock(spark: SparkSession, args: Namespace) -> None:
    """Merge updates from the stock topic into the shelf stock levels table."""
    target = ShelfStockLevels(spark, args.target)
    target.start(read_table(spark, args.data, "releve_stock"))
    target.merge(_open_bus(spark, args).read(STOCK.name))


def daily_revenue(spark: SparkSession, args: Namespace) -> None:
    """Add the sales received since the last run to the daily store totals."""
    DailyRevenue(spark, args.target).advance(
        read_table(spark, args.data, "vente"), args.cutoff
    )


def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Run the load, publish, consume and report steps in order. Rerun to resume."""
    bus = _open_bus(spark, args)
    run_pipeline(spark, args.data, _open_database(spark, args), bus, args.target).show()


def compact_sales(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the target sales table and print the superseded directories."""
    table = SalesTable(spark, args.target)
    table.compact()
    print(*table.superseded(), sep="\n")


def erase_lapsed(spark: SparkSession, args: Namespace) -> None:
    """Copy any missing tables to the target, then erase lapsed customers from the target tables."""
    records = CustomerRecords(spark, args.target)
    records.copy_from(args.data)
    if stale_paths := records.erase(
        records.lapsed(args.signed_up_before, args.absent_since)
    ):
        raise RuntimeError(f"to complete the erasure, remove {', '.join(stale_paths)}")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the named job on a directory of input tables."""
    result = JOBS[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


STREAM_OPTIONS = ("--target", "--checkpoint", "--every")
BUS_OPTIONS = ("--bus", "--bus-option", "--ack-timeout")
JDBC_OPTIONS = ("--jdbc-class", "--connections")
DATABASE_OPTIONS = ("--database", *JDBC_OPTIONS)
COMMANDS = {
    load_reference: ("--data", *DATABASE_OPTIONS, "--target", "--as-of"),
    load_new_ids: ("--data", *DATABASE_OPTIONS),
    export: (*DATABASE_OPTIONS, "--target"),
    publish_new: ("--data", *BUS_OPTIONS, "--target", "--cutoff"),
    publish_sales: ("--data", *BUS_OPTIONS, "--snapshot-from", *JDBC_OPTIONS),
    publish_sensors: ("--data", *BUS_OPTIONS),
    publish_contacts: ("--data", *DATABASE_OPTIONS, *BUS_OPTIONS),
    ingest_sales: ("--data", *BUS_OPTIONS, *STREAM_OPTIONS, "--limits", "--replay"),
    ingest_sensors: ("--data", *BUS_OPTIONS, *STREAM_OPTIONS, "--limits", "--replay"),
    consolidate_sales: ("--data", *BUS_OPTIONS, "--target"),
    archive: (*BUS_OPTIONS, *STREAM_OPTIONS),
    replay_archive: ("--archive", *BUS_OPTIONS, "--since"),
    fan_out: ("--data", *BUS_OPTIONS, *STREAM_OPTIONS),
    monitor: ("--data", *STREAM_OPTIONS, "--backfill"),
    merge_contacts: ("--data", *BUS_OPTIONS, "--target"),
    merge_stock: ("--data", *BUS_OPTIONS, "--target"),
    daily_revenue: ("--data", "--target", "--cutoff"),
    end_to_end: ("--data", *DATABASE_OPTIONS, *BUS_OPTIONS, "--target"),
    compact_sales: ("--target",),
    erase_lapsed: ("--data", "--target", "--signed-up-before", "--absent-since"),
    run: ("--data", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "comptoir", description="The data jobs of a retail chain."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    for command, options in COMMANDS.items():
        parsers[command] = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parsers[command].set_defaults(command=command)
        for option in options:
            parsers[command].add_argument(option, **OPTIONS[option])
    parsers[monitor].add_argument("name", choices=MONITORS)
    parsers[run].add_argument("name", choices=JOBS, metavar="JOB")
    parsers[run].epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in JOBS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        log.exception("%s failed", args.command.__name__)
        return 1
    return 0
