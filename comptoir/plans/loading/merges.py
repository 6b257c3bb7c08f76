"""Tables maintained incrementally by merging in changes on each run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import (
    to_contacts,
    filter_not_null,
    filter_valid_stock_readings,
)
from comptoir.domain.messages import STOCK, decode_contacts
from comptoir.domain.rules import stock_rules
from comptoir.domain.values import SHELF_KEY
from comptoir.functions.amounts import sum_amount
from comptoir.functions.times import MICROSECOND, day_of, timestamp_ntz_literal
from comptoir.operators.combine import union_all
from comptoir.sources.bus import deduplicate_messages
from comptoir.sources.outputs import KeyedTable
from comptoir.sources.quarantine import (
    Quarantine,
    filter_valid_messages,
    classify_messages,
)
from comptoir.sources.scratch import cached, new_folder
from comptoir.sources.tables import SCHEMAS, read_table, read_tables

MONTHLY_CUTOFFS = (datetime(2024, 2, 1), datetime(2024, 3, 1))


class CustomerDirectory:
    """Each customer's e-mail and name, from the most recently received contact message."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"{SCHEMAS['contact']}, received_at timestamp_ntz, message_id bigint"
        self.table = KeyedTable(spark, f"{base_dir}/directory", schema, ["client_id"])
        self.quarantine = Quarantine(spark, f"{base_dir}/quarantine")

    def start(self, customers: DataFrame) -> None:
        """Write the initial version from the customer table, unless it already exists."""
        self.table.commit(to_contacts(customers), 0)

    def merge(self, messages: DataFrame) -> None:
        """Upsert contact messages. The merge is idempotent and order-independent."""
        decoded = decode_contacts(deduplicate_messages(messages))
        with cached(
            classify_messages(decoded, {"client": F.col("client_id").isNotNull()})
        ) as classified:
            self.quarantine.add(classified)
            changes = filter_valid_messages(classified).select(*self.table.columns)
            self.table.upsert(changes, precedence=["received_at", "message_id"])

    def outcomes(self) -> DataFrame:
        """Return current rows marked inserted, updated or unchanged since the initial version."""
        contact = F.struct("email", "name")
        initial = self.table.read(as_of=0).select("client_id", contact.alias("start"))
        outcome = (
            F.when(F.col("start").isNull(), "inserted")
            .when(F.col("start") != contact, "updated")
            .otherwise("unchanged")
        )
        current = self.table.read().join(initial, "client_id", "left")
        return current.select(
            "client_id", "email", "name", outcome.alias("outcome"), "message_id"
        )


class ShelfStockLevels:
    """Each shelf's latest stock level by event time. On ties, messages override stored readings."""

    PRECEDENCE = ("event_time", "from_message", "source_id")
    SCHEMA = """
        magasin_id bigint, produit_id bigint, niveau_stock int, event_time timestamp_ntz,
        from_message boolean, source_id bigint"""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(spark, f"{base_dir}/levels", self.SCHEMA, SHELF_KEY)
        self.quarantine = Quarantine(spark, f"{base_dir}/quarantine")

    def _upsert(
        self, readings: DataFrame, source_id_col: str, from_message: bool
    ) -> None:
        source = {
            "from_message": F.lit(from_message),
            "source_id": F.col(source_id_col),
        }
        self.table.upsert(
            readings.withColumns(source).select(*self.table.columns), self.PRECEDENCE
        )

    def start(self, readings: DataFrame) -> None:
        """Initialize the table with each shelf's latest valid stored reading."""
        self._upsert(
            filter_valid_stock_readings(readings), "reading_id", from_message=False
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert stock messages idempotently and in any order. Unknown sensors are allowed."""
        rules = STOCK.tag_rule() | stock_rules()
        del rules["device"]
        with cached(
            classify_messages(STOCK.decode(deduplicate_messages(messages)), rules)
        ) as classified:
            self.quarantine.add(classified, STOCK.time_column)
            self._upsert(
                filter_valid_messages(classified), "message_id", from_message=True
            )

    def outcomes(self) -> DataFrame:
        """Return current levels marked inserted, updated or kept since the initial version."""
        initial = self.table.read(as_of=0).select(
            *SHELF_KEY, F.lit(True).alias("at_start")
        )
        outcome = (
            F.when(F.col("at_start").isNull(), "inserted")
            .when(F.col("from_message"), "updated")
            .otherwise("kept")
        )
        current = self.table.read().join(initial, list(SHELF_KEY), "left")
        return current.select(
            *SHELF_KEY, "niveau_stock", "event_time", outcome.alias("outcome")
        )


class DailyRevenue:
    """Incremental daily store totals. A late-arriving sale updates the total for its sale date.

    Each run uses its cut-off, in microseconds, as the commit version. Totals and cut-off are
    therefore committed atomically, so an interrupted run cannot cause double counting.
    """

    ORIGIN = datetime(1970, 1, 1)
    KEY = ("sale_date", "magasin_id")
    SCHEMA = """
        sale_date date, magasin_id bigint, sales bigint, revenue decimal(38,2), late_sales bigint,
        last_received_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, self.KEY)

    def last_cutoff(self) -> datetime | None:
        """Return the exclusive ``received_at`` high-water mark, or None before the first run."""
        versions = self.table.versions()
        return self.ORIGIN + versions[-1] * MICROSECOND if versions else None

    def advance(self, sales: DataFrame, cutoff: datetime | None = None) -> None:
        """Add the sales received since the last cut-off and, if given, before ``cutoff``."""
        previous_cutoff = self.last_cutoff()
        if previous_cutoff:
            sales = sales.where(
                F.col("received_at") >= timestamp_ntz_literal(previous_cutoff)
            )
        if cutoff is None:
            max_received_at = sales.agg(F.max("received_at")).first()[0]
            cutoff = max_received_at and max_received_at + MICROSECOND
        if cutoff is None or (previous_cutoff and cutoff <= previous_cutoff):
            return
        new_sales = sales.where(F.col("received_at") < timestamp_ntz_literal(cutoff))
        self.table.commit(
            self._changed_totals(new_sales), (cutoff - self.ORIGIN) // MICROSECOND
        )

    def _changed_totals(self, new_sales: DataFrame) -> DataFrame:
        increments = filter_not_null(new_sales, "date_achat", "magasin_id").select(
            day_of("date_achat").alias("sale_date"),
            "magasin_id",
            F.lit(1).alias("sales"),
            F.col("montant_total").alias("revenue"),
            (day_of("received_at") > day_of("date_achat"))
            .cast("int")
            .alias("late_sales"),
            F.col("received_at").alias("last_received_at"),
            F.lit(True).alias("changed"),
        )
        totals = union_all([increments, self.table.read()]).groupBy(*self.KEY)
        return totals.agg(
            F.sum("sales").alias("sales"),
            sum_amount("revenue").alias("revenue"),
            F.sum("late_sales").alias("late_sales"),
            F.max("last_received_at").alias("last_received_at"),
            F.bool_or("changed").alias("changed"),
        ).where("changed")


def merge_contact_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contact messages into the customer directory; the latest message wins."""
    customers, messages = read_tables(spark, data_dir, "client", "bus_message")
    target = CustomerDirectory(spark, new_folder(spark, "directory"))
    target.start(customers)
    target.merge(messages)
    return target.outcomes()


def merge_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stock messages into the shelf level table; older events never overwrite newer ones."""
    readings, messages = read_tables(spark, data_dir, "releve_stock", "bus_message")
    target = ShelfStockLevels(spark, new_folder(spark, "levels"))
    target.start(readings)
    target.merge(messages)
    return target.outcomes()


def incremental_daily_revenue(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Build daily store totals with one run per cut-off and a final run for the remaining sales."""
    sales = read_table(spark, data_dir, "vente")
    target = DailyRevenue(spark, new_folder(spark, "daily-revenue"))
    for cutoff in (*cutoffs, None):
        target.advance(sales, cutoff)
    return target.table.read()
