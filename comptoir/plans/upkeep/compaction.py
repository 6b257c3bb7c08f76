"""Compaction of the small files that continuous ingestion creates in the sales table."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.amounts import sum_amount, sum_count
from comptoir.functions.json_text import to_json_bytes
from comptoir.functions.times import day_of, hour_of
from comptoir.session import shuffle_parallelism
from comptoir.sources import files
from comptoir.sources.generations import GenerationStore
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import SCHEMAS, from_rows, read_table

ROWS_PER_FILE = 100_000
UNDATED = "none"


class SalesTable:
    """Sales partitioned by purchase date. Each ``sale_date=DATE`` is a :class:`GenerationStore`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._days: dict[str, GenerationStore] = {}

    def _day(self, day: str) -> GenerationStore:
        return self._days.setdefault(
            day, GenerationStore(self.spark, f"{self.path}/sale_date={day}")
        )

    def _all_days(self) -> list[GenerationStore]:
        return list(
            map(self._day, files.partition_values(self.spark, self.path, "sale_date"))
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS["vente"]).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*paths).withColumn("file", F.col("_metadata.file_path"))
        return df.withColumn(
            "day", F.regexp_extract("file", r".*/sale_date=([^/]+)/", 1)
        )

    def _draft(self, df: DataFrame, *partition_columns: str) -> str:
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        df.write.partitionBy("sale_date", *partition_columns).parquet(staging_path)
        return staging_path

    def read(self) -> DataFrame:
        """Read all sales, adding each row's source ``file`` and ``day`` partition value."""
        return self._read(
            [path for partition in self._all_days() if (path := partition.current())]
        )

    def superseded(self) -> list[str]:
        """List directories that a compaction replaced but kept because it did not create them."""
        return [
            path for partition in self._all_days() for path in partition.superseded()
        ]

    def land(self, sales: DataFrame) -> None:
        """Append sales as hourly ingestion does, with separate files for each arrival hour."""
        sale_date = F.coalesce(
            F.translate(day_of("date_achat").cast("string"), "+", ""), F.lit(UNDATED)
        )
        hour = F.concat_ws("-", day_of("received_at"), F.hour("received_at"))
        df = sales.withColumns({"sale_date": sale_date, "arrival_hour": hour})
        staging_path = self._draft(
            df.repartition(shuffle_parallelism(self.spark), sale_date, hour),
            "arrival_hour",
        )
        for day in files.partition_values(self.spark, staging_path, "sale_date"):
            if current_path := self._day(day).current():
                files.move(
                    self.spark,
                    f"{staging_path}/sale_date={day}",
                    f"{current_path}/{uuid.uuid4().hex}",
                )
            else:
                self._day(day).advance(f"{staging_path}/sale_date={day}")

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> dict[str, int]:
        """Rewrite partitions with too many files and return each partition's previous file count.

        A partition switches to its new files only after its row count and checksum are verified.
        Partitions are committed one at a time, so the next run finishes an interrupted compaction.
        Ingestion must be paused while this runs.
        """
        stats_before = _partition_stats(self.read())
        target_files = {
            day: math.ceil(stats.rows / rows_per_file)
            for day, stats in stats_before.items()
        }
        to_compact = [
            (day, count)
            for day, count in target_files.items()
            if stats_before[day].files > count
        ]
        if to_compact:
            # Small enough to broadcast: at most one row per table partition.
            file_counts = F.broadcast(
                from_rows(self.spark, to_compact, "day string, files int")
            )
            stored_sales = self._read(
                [self._day(day).current() for day, _ in to_compact]
            )
            df = stored_sales.join(file_counts, "day")
            repartitioned = df.repartition(
                shuffle_parallelism(self.spark),
                "day",
                F.pmod(F.xxhash64("sale_id"), "files"),
            )
            staging_path = self._draft(
                repartitioned.drop("file", "files").withColumnRenamed(
                    "day", "sale_date"
                )
            )
            stats_after = _partition_stats(self._read([staging_path]))
            for day, _ in to_compact:
                if (
                    day not in stats_after
                    or stats_after[day].content != stats_before[day].content
                ):
                    raise RuntimeError(
                        f"the compacted sales of {day} differ from the stored ones"
                    )
                self._day(day).advance(f"{staging_path}/sale_date={day}")
        return {day: stats.files for day, stats in stats_before.items()}


def _partition_stats(sales: DataFrame) -> dict[str, Row]:
    """Return each partition's number of ``files`` and ``rows``, and its ``content`` checksum."""
    row_hash = F.xxhash64(to_json_bytes(F.struct(sales.drop("file").columns)))
    stats = sales.groupBy("day").agg(
        F.count_distinct("file").alias("files"),
        F.count("*").alias("rows"),
        F.struct(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).alias("content"),
    )
    return {row.day: row for row in stats.collect()}


def compact_sales_table(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Ingest sales into hourly files, compact them and report statistics per daily partition."""
    table = SalesTable(spark, new_folder(spark, "sales-table"))
    table.land(read_table(spark, data_dir, "vente"))
    files_before = from_rows(
        spark, table.compact(rows_per_file).items(), "day string, files_before bigint"
    )
    daily_stats = (
        table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("sales"),
            sum_count(F.array_size("details")).alias("lines"),
            sum_amount("montant_total").alias("revenue"),
            F.count_distinct(hour_of("received_at")).alias("arrival_hours"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return daily_stats.join(files_before, "day").select(
        F.col("day").try_cast("date").alias("sale_date"),
        *daily_stats.columns[1:-1],
        "files_before",
        "files_after",
    )
