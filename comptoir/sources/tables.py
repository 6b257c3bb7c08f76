"""Readers for the retail input tables at ``<data_dir>/<name>.parquet`` (a file or directory).

Schemas are declared, never inferred. Names are French because the source systems use them.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "magasin": """
        magasin_id bigint, nom string, adresse string, ville string, code_postal string,
        region string""",
    "produit": "produit_id bigint, nom string, categorie string, prix decimal(12,2), stock int",
    "client": """
        client_id bigint, nom string, prenom string, email string, date_naissance date,
        sexe string, ville string, date_inscription timestamp_ntz""",
    "capteur": "capteur_id bigint, type_capteur string, emplacement string",
    "camera": "camera_id bigint, magasin_id bigint",
    "contact": "client_id bigint, email string, name string",
    "ticket": """
        ticket_id bigint, client_id bigint, magasin_id bigint, date_achat timestamp_ntz,
        mode_paiement string""",
    "ticket_ligne": "ticket_id bigint, line_no int, produit_id bigint, quantite int",
    "vente": """
        sale_id bigint, client_id bigint, magasin_id bigint, date_achat timestamp_ntz,
        montant_total decimal(18,2), mode_paiement string,
        details array<struct<produit_id: bigint, quantite: int, prix_unitaire: decimal(12,2)>>,
        metadata struct<source: string, timestamp: decimal(16,6)>, received_at timestamp_ntz""",
    "releve_stock": """
        reading_id bigint, capteur_id bigint, produit_id bigint, magasin_id bigint,
        niveau_stock int, event_time timestamp_ntz, received_at timestamp_ntz""",
    "frequentation": """
        reading_id bigint, camera_id bigint, nombre_clients int, event_time timestamp_ntz,
        received_at timestamp_ntz""",
    "bus_message": """
        message_id bigint, topic string, msg_key binary, msg_value binary,
        received_at timestamp_ntz""",
}

# In foreign key dependency order, parents first. The primary key of table X is the column X_id.
REFERENCE_TABLES = ("magasin", "produit", "client", "capteur", "camera")

# Maximum bytes a file stream reads per micro-batch for each core in the cluster.
BATCH_BYTES_PER_CORE = 256 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_reference_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read stores, products, customers, sensors and cameras, keyed by table name, parents first."""
    return {name: read_table(spark, data_dir, name) for name in REFERENCE_TABLES}


def stream_files(
    spark: SparkSession, pattern: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files as a stream, in micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, for jobs that do not depend on arrival order."""
    # A plain path would have to be a directory; a glob pattern can also match a single file.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows with an explicit, nullable schema.

    The rows are embedded in the query plan via Arrow, so reading them starts no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
