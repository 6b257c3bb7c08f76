"""Personal data erasure for lapsed customers."""

import logging
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.messages import CONTACT_TOPIC, SALES
from comptoir.functions.amounts import sum_count
from comptoir.functions.times import timestamp_ntz_literal
from comptoir.operators.combine import union_all, union_tagged
from comptoir.operators.skew import skew_join
from comptoir.sources.generations import GenerationStore
from comptoir.sources.outputs import VersionedTable
from comptoir.sources.scratch import materialize, new_folder
from comptoir.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

SIGNED_UP_BEFORE = date(2023, 4, 1)
ABSENT_SINCE = date(2024, 2, 1)

# Purchases are retained for accounting, with the customer ID set to null.
ANONYMISED = ("vente", "ticket")
TABLES = ("contact", "bus_message", *ANONYMISED, "client")


def _parse_canonical_id(raw_id: Column) -> Column:
    parsed_id = raw_id.try_cast("long")
    return F.when(parsed_id.cast("string") == raw_id, parsed_id)


def with_owner(table_name: str, df: DataFrame) -> DataFrame:
    """Add an ``owner`` column with the ID of the customer each row refers to, or null.

    Sale messages use the ID in the payload, falling back to the message key if decoding fails.
    Contact messages use the ID at the start of the payload, even if the rest is malformed.
    """
    if table_name != "bus_message":
        return df.withColumn("owner", F.col("client_id"))
    id_from_key = _parse_canonical_id(F.col("msg_key").cast("string"))
    sale_owner = F.when(F.isnull("reason"), F.col("client_id")).otherwise(id_from_key)
    id_from_prefix = F.regexp_extract(
        F.col("msg_value").cast("string"), r"\A\{'client_id': (-?\d+),", 1
    )
    contact_owner = F.when(
        F.col("topic") == CONTACT_TOPIC, _parse_canonical_id(id_from_prefix)
    )
    other_messages = df.where(F.col("topic") != SALES.name).withColumn(
        "owner", contact_owner
    )
    return (
        SALES.decode(df)
        .select(*df.columns, sale_owner.alias("owner"))
        .union(other_messages)
    )


class CustomerRecords:
    """Stored copies of the tables that contain personal data, with a log of erased customer IDs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.erased = VersionedTable(spark, f"{folder}/erased", "client_id bigint")
        self._tables = {
            name: GenerationStore(spark, f"{folder}/{name}") for name in TABLES
        }

    def _replace(self, table_name: str, df: DataFrame) -> None:
        staging_path = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        self._tables[table_name].advance(staging_path)

    def copy_from(self, data_dir: str) -> None:
        """Copy each table that is not already stored. The source is not modified."""
        for name, table in self._tables.items():
            if table.current() is None:
                self._replace(name, read_table(self.spark, data_dir, name))

    def read(self, table_name: str) -> DataFrame:
        """Read the current generation of a table."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self._tables[table_name].current()
        )

    def lapsed(self, signed_up_before: date, absent_since: date) -> DataFrame:
        """Return IDs of customers who predate the signup cutoff and made no recent purchase.

        A purchase is recent if it was made on or after ``absent_since``.
        """
        candidates = self.read("client").where(
            F.col("date_inscription") < timestamp_ntz_literal(signed_up_before)
        )
        recent_purchases = (
            self.read(name).where(
                F.col("date_achat") >= timestamp_ntz_literal(absent_since)
            )
            for name in ANONYMISED
        )
        active_ids = union_all(
            df.select("client_id") for df in recent_purchases
        ).distinct()
        return candidates.select("client_id").join(active_ids, "client_id", "left_anti")

    def erase(self, customer_ids: DataFrame) -> list[str]:
        """Erase the given ``client_id`` values and finish any interrupted erasures.

        The IDs are logged first, then each table that still contains a logged ID is rewritten.
        Returns the superseded directories created by earlier runs. These still contain erased rows
        and must be deleted by their owner, because a job only deletes what it wrote itself.
        """
        new_ids = customer_ids.join(
            self.erased.read(), "client_id", "left_anti"
        ).distinct()
        self.erased.commit(new_ids, self.erased.next_version())
        erased_ids = self.erased.read().selectExpr(
            "client_id AS owner", "true AS erased"
        )
        for name in TABLES:
            df = self.read(name)
            flagged = skew_join(
                with_owner(name, df), erased_ids, "owner", spread_by=df.columns[0]
            )
            if flagged.where("erased").isEmpty():
                continue
            if name in ANONYMISED:
                scrubbed = flagged.withColumn(
                    "client_id", F.when(F.isnull("erased"), F.col("client_id"))
                )
            else:
                scrubbed = flagged.where(F.isnull("erased"))
            self._replace(name, scrubbed.select(df.columns))
        superseded_paths = [
            path for table in self._tables.values() for path in table.superseded()
        ]
        for path in superseded_paths:
            log.warning("%s is superseded and still holds erased rows", path)
        return superseded_paths

    def rows_by_owner(self) -> DataFrame:
        """Count rows per table and owner. IDs that never belonged to a customer map to null."""
        customer_ids = (
            self.read("client").select("client_id").union(self.erased.read()).distinct()
        )
        owners_by_table = {
            name: with_owner(name, self.read(name)).select("owner") for name in TABLES
        }
        counts = (
            union_tagged("table_name", owners_by_table)
            .groupBy("table_name", "owner")
            .count()
        )
        joined = counts.join(customer_ids, F.col("owner") == F.col("client_id"), "left")
        return joined.groupBy("table_name", "client_id").agg(
            F.sum("count").alias("count")
        )


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    signed_up_before: date = SIGNED_UP_BEFORE,
    absent_since: date = ABSENT_SINCE,
) -> DataFrame:
    """Erase lapsed customers from copies of the tables, and count rows before and after."""
    records = CustomerRecords(spark, new_folder(spark, "records"))
    records.copy_from(data_dir)
    counts_before = materialize(records.rows_by_owner()).withColumnRenamed(
        "count", "rows_before"
    )
    records.erase(records.lapsed(signed_up_before, absent_since))
    counts_after = records.rows_by_owner().withColumnRenamed("count", "rows_after")
    measures = (sum_count(name).alias(name) for name in ("rows_before", "rows_after"))
    return (
        union_all([counts_before, counts_after])
        .groupBy("table_name", "client_id")
        .agg(*measures)
    )
