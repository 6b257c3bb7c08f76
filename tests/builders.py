"""Builders for small test tables. All names, addresses and messages in the tests are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comptoir.sources.tables import SCHEMAS

MONDAY = datetime(2024, 3, 4)


def at(hours: float = 0, minutes: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from Monday 2024-03-04 00:00."""
    return MONDAY + timedelta(hours=hours, minutes=minutes, **kwargs)


def line(
    product_id: int | None, quantity: int | None = 1, price: str | None = "10.00"
) -> dict:
    return {
        "produit_id": product_id,
        "quantite": quantity,
        "prix_unitaire": price and Decimal(price),
    }


def sale(sale_id: int, time: datetime | None = MONDAY, **overrides) -> dict:
    """Build a valid sale with no arrival delay, then apply any field overrides."""
    defaults = {
        "sale_id": sale_id,
        "client_id": 1,
        "magasin_id": 1,
        "date_achat": time,
        "montant_total": Decimal("10.00"),
        "mode_paiement": "CB",
        "details": [line(1)],
        "received_at": time or MONDAY,
    }
    return defaults | overrides


def reading(reading_id: int, time: datetime, stock_level: int, **overrides) -> dict:
    """Build a stock reading for product 1 in store 1 with no arrival delay."""
    ids = {"reading_id": reading_id, "capteur_id": 1, "produit_id": 1, "magasin_id": 1}
    return (
        ids
        | {"niveau_stock": stock_level, "event_time": time, "received_at": time}
        | overrides
    )


def message(
    message_id: int, topic: str, value: str | bytes | None, **overrides
) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    envelope = {"message_id": message_id, "topic": topic, "msg_value": payload}
    return envelope | {"received_at": MONDAY} | overrides


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


class FileStreamSource:
    """A streaming file source for one table that tests can append rows to."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self.folder = folder / f"{table}-feed"
        self.table = table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def add(self, *rows: dict) -> DataFrame:
        """Append the rows as a new Parquet file and return the stream."""
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            _to_arrow_table(self.table, list(rows)),
            self.folder / f"{file_index}.parquet",
        )
        return self.stream
