"""Transform point-of-sale receipts into priced, nested sale messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, get_in_stock_products
from comptoir.domain.messages import SALES
from comptoir.functions.amounts import (
    AMOUNT_TYPE,
    SALE_TOTAL_TYPE,
    basket_total,
    line_amount,
)
from comptoir.operators.columns import with_column_barrier
from comptoir.operators.rules import broken_rules
from comptoir.operators.skew import skew_join
from comptoir.plans.loading.reference import Snapshot
from comptoir.sources.bus import Bus, create_temporary_bus
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import read_tables

TICKET_PRODUCER = "ticket"


def add_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Join prices to receipt lines as ``prix_unitaire``; drop lines with no quantity or price."""
    unit_prices = filter_not_null(prices, "prix").select(
        "produit_id", F.col("prix").alias("prix_unitaire")
    )
    valid_lines = filter_not_null(lines, "produit_id", "quantite")
    return skew_join(
        valid_lines, unit_prices, "produit_id", spread_by="ticket_id", how="inner"
    )


def nest_lines(lines: DataFrame, header: Sequence[str] = ("ticket_id",)) -> DataFrame:
    """Collect each ticket's distinct priced lines into a ``details`` array, in line order.

    Collecting the whole group is unavoidable here, since a ticket's lines form a single message.
    """
    distinct_lines = F.collect_set(
        F.struct("line_no", "produit_id", "quantite", "prix_unitaire")
    )
    details = F.transform(
        F.sort_array(distinct_lines), lambda line: line.dropFields("line_no")
    )
    return lines.groupBy(*header).agg(details.alias("details"))


def assemble_sales(
    tickets: DataFrame, lines: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Build one sale per ticket with a timestamp, a known customer and store, and a priced line.

    Each sale includes its message metadata. Tickets are filtered before their lines are aggregated.
    Tickets whose total overflows ``SALE_TOTAL_TYPE`` are also dropped.
    """
    headers = filter_not_null(tickets, "client_id", "magasin_id", "date_achat")
    for key, dimension in (
        ("client_id", snapshot.customers),
        ("magasin_id", snapshot.stores),
    ):
        headers = skew_join(
            headers,
            dimension,
            key,
            spread_by="ticket_id",
            how="inner",
            sample_from=tickets,
        )
    priced = add_prices(lines, snapshot.prices)
    sale_lines = skew_join(
        priced,
        materialize(headers),
        "ticket_id",
        spread_by="line_no",
        how="inner",
        sample_from=lines,
    )
    total = basket_total().try_cast(SALE_TOTAL_TYPE)
    sales = with_column_barrier(
        nest_lines(sale_lines, tickets.columns), "montant_total", total
    )
    return SALES.stamp(filter_not_null(sales, "montant_total"))


def find_unpublishable_tickets(
    tickets: DataFrame, lines: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the tickets that :func:`assemble_sales` drops, with all failed rules in ``reasons``."""
    enriched = tickets
    for key, dimension in (
        ("client_id", snapshot.customers),
        ("magasin_id", snapshot.stores),
    ):
        known_keys = dimension.withColumn(f"{key}_known", F.lit(True))
        enriched = skew_join(
            enriched, known_keys, key, spread_by="ticket_id", sample_from=tickets
        )
    totals = add_prices(lines, snapshot.prices).distinct().groupBy("ticket_id")
    totals = totals.agg(F.sum(line_amount()).alias("total"))
    rules = {
        "client": F.col("client_id_known"),
        "store": F.col("magasin_id_known"),
        "time": F.col("date_achat").isNotNull(),
        "lines": F.col("total").isNotNull(),
        "total": F.col("total").try_cast(SALE_TOTAL_TYPE).eqNullSafe(F.col("total")),
    }
    validated = enriched.join(totals, "ticket_id", "left").select(
        "ticket_id",
        "client_id",
        "magasin_id",
        "date_achat",
        broken_rules(rules).alias("reasons"),
    )
    return filter_not_null(validated, "reasons")


def build_sale_messages(
    tickets: DataFrame, lines: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Encode the given receipts as sale message envelopes."""
    return SALES.encode(
        assemble_sales(tickets, lines, snapshot), "ticket_id", TICKET_PRODUCER
    )


def publish_receipts(
    tickets: DataFrame, lines: DataFrame, snapshot: Snapshot, bus: Bus
) -> int:
    """Publish the given receipts as sales, keyed by customer; return the acknowledged count."""
    return bus.publish(build_sale_messages(tickets, lines, snapshot))


def read_published_sales(bus: Bus) -> DataFrame:
    """Read the sales topic, returning each raw payload with its main parsed fields."""
    return SALES.unpack(bus.read(SALES.name)).select(
        F.col("message_id").alias("ticket_id"),
        "topic",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string").alias("payload"),
        "magasin_id",
        "mode_paiement",
        "date_achat",
        F.col("metadata.timestamp").alias("epoch_seconds"),
        "montant_total",
        _concat_detail_field("produit_id").alias("produit_ids"),
    )


def _concat_detail_field(field: str) -> Column:
    return F.array_join(F.col("details")[field].cast("array<string>"), ",")


def _read_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Snapshot]:
    snapshot = Snapshot.of(
        *read_tables(spark, data_dir, "client", "magasin", "produit")
    )
    return *read_tables(spark, data_dir, "ticket", "ticket_ligne"), snapshot


def publish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert receipts to sale messages, publish them keyed by customer and read them back."""
    bus = create_temporary_bus(spark)
    publish_receipts(*_read_receipts(spark, data_dir), bus)
    return read_published_sales(bus)


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each receipt line from the catalogue, keeping only products in stock."""
    lines, products = read_tables(spark, data_dir, "ticket_ligne", "produit")
    priced = add_prices(lines, get_in_stock_products(products)).distinct()
    return priced.select(
        *lines.columns,
        "prix_unitaire",
        line_amount().cast(AMOUNT_TYPE).alias("line_amount"),
    )


def nest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticket's priced lines into ordered lists of products, quantities and prices."""
    lines, products = read_tables(spark, data_dir, "ticket_ligne", "produit")
    return nest_lines(add_prices(lines, get_in_stock_products(products))).select(
        "ticket_id",
        F.array_size("details").alias("line_count"),
        _concat_detail_field("produit_id").alias("produit_ids"),
        _concat_detail_field("quantite").alias("quantities"),
        _concat_detail_field("prix_unitaire").alias("prices"),
    )


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sales built from the receipts, without publishing them."""
    return assemble_sales(*_read_receipts(spark, data_dir)).select(
        "ticket_id",
        "client_id",
        "magasin_id",
        "date_achat",
        "montant_total",
        "mode_paiement",
        F.array_size("details").alias("line_count"),
        F.col("metadata.source").alias("sender"),
        F.col("metadata.timestamp").alias("epoch_seconds"),
    )


def withheld_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipts that are not published as sales, and why, so none is dropped silently."""
    return find_unpublishable_tickets(*_read_receipts(spark, data_dir))
