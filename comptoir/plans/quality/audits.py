"""Cross-row audits: referential integrity, duplicate detection and reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import to_contacts, filter_not_null
from comptoir.functions.amounts import (
    AMOUNT_TYPE,
    amount_or_zero,
    basket_total,
    is_priced,
    zero_if_null,
)
from comptoir.functions.times import seconds_between
from comptoir.operators.combine import reconcile, union_all, union_tagged
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import SCHEMAS, read_table, read_tables

# Foreign keys, written as table.column or table.array.field. X_id references table X.
FOREIGN_KEYS = (
    "vente.client_id",
    "vente.magasin_id",
    "vente.details.produit_id",
    "ticket.client_id",
    "ticket.magasin_id",
    "ticket_ligne.ticket_id",
    "ticket_ligne.produit_id",
    "releve_stock.capteur_id",
    "releve_stock.produit_id",
    "releve_stock.magasin_id",
    "frequentation.camera_id",
    "camera.magasin_id",
)
SALE_HEADER = ("client_id", "magasin_id", "date_achat", "montant_total")


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[str] = FOREIGN_KEYS
) -> DataFrame:
    """Return the ids missing from each foreign key's parent table, with their child row counts.

    Ids are aggregated before the anti join, so a hot key reaches the join as a single row.
    """
    key_cols = [foreign_key.rsplit(".", 1)[1] for foreign_key in foreign_keys]
    references = []
    for index, foreign_key in enumerate(foreign_keys):
        child_table, column_path = foreign_key.split(".", 1)
        ids = F.explode(column_path) if "." in column_path else F.col(column_path)
        references.append(
            tables[child_table].select(F.lit(index), ids).toDF("number", "missing_id")
        )
    parent_ids = union_tagged(
        "key",
        {
            key: tables[key.removesuffix("_id")].select(key).toDF("missing_id")
            for key in key_cols
        },
    )
    return (
        filter_not_null(union_all(references), "missing_id")
        .groupBy("number", "missing_id")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("key", F.get(F.lit(key_cols), "number"))
        .join(parent_ids, ["missing_id", "key"], "left_anti")
        .select(
            F.get(F.lit(list(foreign_keys)), "number").alias("link"),
            "missing_id",
            "occurrences",
        )
    )


def recompute_totals(sales: DataFrame) -> DataFrame:
    """Compare each sale's stated total with the sum of its priced lines, without a shuffle."""
    unpriced_lines = F.filter("details", lambda line: ~is_priced(line))
    totals = sales.withColumn("lines_total", amount_or_zero(basket_total()))
    return totals.select(
        "sale_id",
        "montant_total",
        "lines_total",
        (F.col("montant_total") - F.col("lines_total"))
        .cast(AMOUNT_TYPE)
        .alias("difference"),
        zero_if_null(F.array_size(unpriced_lines)).alias("unpriced_lines"),
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find dated sales that duplicate the content of one received earlier, with the original's id.

    A header hash first narrows the search to a few candidate duplicates. These are then compared
    in full, including their lines, so a hash collision cannot cause a false match.
    """
    hashed_sales = filter_not_null(sales, "date_achat").withColumn(
        "header", F.xxhash64(*SALE_HEADER)
    )
    duplicate_hashes = materialize(
        hashed_sales.groupBy("header").count().where("count > 1").select("header")
    )
    candidates = materialize(
        skew_join(
            hashed_sales, duplicate_hashes, "header", spread_by="sale_id", how="inner"
        ).select(
            "sale_id",
            "received_at",
            F.struct("header", *SALE_HEADER, "mode_paiement", "details").alias(
                "content"
            ),
        )
    )
    content_groups = candidates.groupBy("content").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("received_at", "sale_id")).alias("first"),
    )
    members = skew_join(
        candidates, content_groups, "content", spread_by="sale_id", how="inner"
    )
    return members.where(F.col("sale_id") != F.col("first.sale_id")).select(
        "sale_id",
        F.col("first.sale_id").alias("first_sale_id"),
        "copies",
        seconds_between("first.received_at", "received_at").alias("delay_seconds"),
        "content.montant_total",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys across sales, receipts, readings and cameras."""
    table_names = SCHEMAS.keys() - {"contact", "bus_message"}
    return find_orphan_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def reconcile_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contact list with the customer table and list missing and extra rows."""
    customers, contacts = read_tables(spark, data_dir, "client", "contact")
    return reconcile(to_contacts(customers), contacts)


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity times price over the lines of every sale."""
    return recompute_totals(read_table(spark, data_dir, "vente")).select(
        "sale_id", "lines_total"
    )


def basket_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose stated total is missing or differs from the sum of their lines."""
    totals = recompute_totals(read_table(spark, data_dir, "vente"))
    return totals.where(~F.col("montant_total").eqNullSafe(F.col("lines_total")))


def resent_sale_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that duplicate an earlier sale's content under a new id, for review."""
    return find_duplicate_sales(read_table(spark, data_dir, "vente"))
