"""Load the reference tables into a database and snapshot the dimensions that sales reference."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import get_in_stock_products
from comptoir.domain.rules import customer_rules, product_rules, sensor_rules
from comptoir.domain.values import PERIOD_END
from comptoir.operators.combine import count_tables, union_tagged
from comptoir.operators.rules import broken_rules
from comptoir.operators.skew import skew_join
from comptoir.sources.database import SOURCE_ID, Database, scratch_database
from comptoir.sources.outputs import VersionedTable
from comptoir.sources.scratch import materialize, materialize_with_metrics, new_folder
from comptoir.sources.tables import (
    REFERENCE_TABLES,
    SCHEMAS,
    from_rows,
    read_reference_tables,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

REJECTED_SCHEMA = (
    "table_name string, row_id bigint, broken_rules string, row_json string"
)
REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
)


def validate_reference_tables(
    tables: Mapping[str, DataFrame], as_of: date
) -> dict[str, DataFrame]:
    """Add a ``broken_rules`` column to each of the five tables; it is null for valid rows."""
    stores = tables["magasin"].select("magasin_id", F.lit(True).alias("store_found"))
    cameras = skew_join(tables["camera"], stores, "magasin_id", spread_by="camera_id")
    checks = {
        "magasin": (tables["magasin"], {"id": F.col("magasin_id").isNotNull()}),
        "produit": (tables["produit"], product_rules()),
        "client": (tables["client"], customer_rules(as_of)),
        "capteur": (tables["capteur"], sensor_rules()),
        "camera": (cameras, {"store": F.col("store_found")}),
    }
    return {
        name: df.select(
            *tables[name].columns, broken_rules(rules).alias("broken_rules")
        )
        for name, (df, rules) in checks.items()
    }


def validate_and_load(
    tables: Mapping[str, DataFrame],
    database: Database,
    quarantine_path: str,
    as_of: date,
) -> DataFrame:
    """Load the valid rows of the five tables in one transaction and return the row counts.

    Rejected rows are written in full, with their failed rules, to the table at ``quarantine_path``,
    which gets a new version per attempt. If the load fails, the target tables are left unchanged.
    """
    spark = tables["magasin"].sparkSession
    valid = {}
    rejected = {}
    observations = {name: Observation() for name in tables}
    for name, df in validate_reference_tables(tables, as_of).items():
        valid[name] = df.where(F.col("broken_rules").isNull()).drop("broken_rules")
        observed = df.observe(observations[name], F.count("*").alias("rows"))
        rejected[name] = observed.where(F.col("broken_rules").isNotNull()).select(
            F.col(f"{name}_id").alias("row_id"),
            "broken_rules",
            F.to_json(F.struct(*tables[name].columns)).alias("row_json"),
        )

    quarantine_table = VersionedTable(spark, quarantine_path, REJECTED_SCHEMA)
    version = quarantine_table.next_version()
    quarantine_table.commit(union_tagged("table_name", rejected), version)
    database.load(valid)

    rejected_counts = dict(
        quarantine_table.history([version]).groupBy("table_name").count().collect()
    )
    report = [
        (
            name,
            observations[name].get["rows"],
            database.count(name),
            rejected_counts.get(name, 0),
        )
        for name in valid
    ]
    return from_rows(spark, report, REPORT_SCHEMA)


def entity_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, keyed by ``entity`` and ``entity_id``, keeping their other columns."""
    renamed = {
        n: df.withColumnRenamed(f"{n}_id", "entity_id") for n, df in tables.items()
    }
    return union_tagged("entity", renamed)


@dataclass(frozen=True)
class Snapshot:
    """Reference data for sales: customer ids, store ids, and in-stock products with prices."""

    customers: DataFrame
    stores: DataFrame
    prices: DataFrame

    @classmethod
    def of(
        cls, customers: DataFrame, stores: DataFrame, products: DataFrame
    ) -> "Snapshot":
        """Build a snapshot from three tables, which must not change while it is in use."""
        return cls(
            customers.select("client_id"),
            stores.select("magasin_id"),
            get_in_stock_products(products),
        )

    @classmethod
    def scan(cls, database: Database) -> "Snapshot":
        """Materialize a snapshot from a database, so that a retried task sees the same prices."""
        lazy_snapshot = cls.of(
            *(database.read(n, SCHEMAS[n]) for n in ("client", "magasin", "produit"))
        )
        materialized = {}
        for name, df in vars(lazy_snapshot).items():
            materialized[name], metrics = materialize_with_metrics(
                df, size=F.count("*")
            )
            log.info("the snapshot holds %d %s", metrics["size"], name)
        return cls(**materialized)


def load_reference_tables(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Load the five reference tables atomically, quarantine invalid rows and return row counts."""
    tables = read_reference_tables(spark, data_dir)
    with scratch_database(spark) as database:
        return validate_and_load(tables, database, new_folder(spark, "rejected"), as_of)


def read_id_mappings(database: Database) -> DataFrame:
    """Return each stored row's source and generated ids, plus both store ids for cameras."""
    tables = {name: database.read(name) for name in REFERENCE_TABLES}
    stores = materialize(
        tables["magasin"].selectExpr("magasin_id", f"{SOURCE_ID} AS store_source_id")
    )
    cameras = skew_join(
        materialize(tables["camera"]), stores, "magasin_id", spread_by="camera_id"
    )
    label_columns = {
        "magasin": "nom",
        "produit": "nom",
        "client": "nom",
        "capteur": "emplacement",
    }
    id_mappings = {
        name: tables[name].selectExpr(
            SOURCE_ID, f"{name}_id AS new_id", f"{label} AS label"
        )
        for name, label in label_columns.items()
    }
    id_mappings["camera"] = cameras.selectExpr(
        SOURCE_ID,
        "camera_id AS new_id",
        "magasin_id AS store_new_id",
        "store_source_id",
    )
    return union_tagged("table_name", id_mappings)


def load_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reference tables with database-generated ids and return the id mappings."""
    with scratch_database(spark) as database:
        database.load_generating_ids(read_reference_tables(spark, data_dir))
        return materialize(read_id_mappings(database))


def reference_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a database for all customer ids, all store ids, and in-stock products with prices."""
    table_names = ("magasin", "produit", "client")
    with scratch_database(spark) as database:
        database.load({name: read_table(spark, data_dir, name) for name in table_names})
        snapshot = Snapshot.scan(database)
    return entity_ids(
        {
            "client": snapshot.customers,
            "magasin": snapshot.stores,
            "produit": snapshot.prices,
        }
    )


def scan_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer table into a database and read it back over parallel connections."""
    with scratch_database(spark) as database:
        database.load({"client": read_table(spark, data_dir, "client")})
        return materialize(database.read("client", SCHEMAS["client"]))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each of the five reference tables."""
    return count_tables(read_reference_tables(spark, data_dir))


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids of all customers and stores."""
    snapshot = Snapshot.of(
        *read_tables(spark, data_dir, "client", "magasin", "produit")
    )
    return entity_ids({"client": snapshot.customers, "magasin": snapshot.stores})


def in_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the in-stock products with their prices."""
    return get_in_stock_products(read_table(spark, data_dir, "produit"))
