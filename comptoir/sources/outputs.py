"""Parquet output tables with idempotent writes.

When an interrupted micro-batch or scheduled run is retried, the write is either a no-op or
completes the first attempt. All tables are append-only and assume a single writer at a time. Any
Parquet reader can read a :class:`VersionedTable` or an :class:`EventTable`. A :class:`KeyedTable`
also contains superseded rows, so external readers must keep only the highest ``version`` per key.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.functions import ColumnOrName
from comptoir.operators.ranking import latest_per_key
from comptoir.sources import files

MINUTES_PER_DAY = 1440
ID_BITS_PER_MINUTE = 16
# Appends partition by minute, hour or day, using the finest grain within this directory limit.
FOLDERS_PER_APPEND = 96
# Appends that touch more partitions than this skip partition pruning and scan the whole table.
MAX_LISTED_PARTITIONS = 2000


def _read(
    spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given partition directories without listing the rest of the table."""
    reader = spark.read.schema(schema)
    if folders:
        reader = reader.option("basePath", root)
    return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
        *schema.names
    )


@dataclass(frozen=True)
class VersionedTable:
    """An append-only table that stores each commit in a ``version=N`` directory.

    Commits are staged and then renamed into place, which makes them atomic. Like a streaming
    checkpoint, this requires a file system with atomic renames.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def versions(self, max_version: int | None = None) -> list[int]:
        """Return committed versions, oldest first, optionally up to ``max_version`` inclusive."""
        versions = map(int, files.partition_values(self.spark, self.path, "version"))
        return sorted(v for v in versions if max_version is None or v <= max_version)

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def has_version(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return files.exists(self.spark, f"{self.path}/version={version}")

    def commit(self, df: DataFrame, version: int) -> bool:
        """Commit rows as ``version`` unless it already exists. Return whether it was written."""
        if self.has_version(version):
            return False
        staging = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        df.to(StructType.fromDDL(self.schema)).write.parquet(staging)
        files.move(self.spark, staging, f"{self.path}/version={version}")
        return True

    def history(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        schema = StructType.fromDDL(f"{self.schema}, version bigint")
        return _read(self.spark, schema, self.path, [f"version={v}" for v in versions])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.history(self.versions()).drop("version")


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table in which each key's current row is the one with the highest version.

    Commits contain only changed rows, so the rest of the table is not rewritten. A snapshot is
    written every ``snapshot_every`` commits, and reads start from the latest applicable snapshot.
    """

    key: Sequence[str]
    snapshot_every: int = 50

    @property
    def _snapshots(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/_snapshots", self.schema)

    def commit(self, df: DataFrame, version: int) -> bool:
        """Upsert rows as ``version``. ``df`` must have at most one row per key."""
        committed = super().commit(df, version)
        if committed and len(self.versions()) % self.snapshot_every == 0:
            self._snapshots.commit(self.read(version), version)
        return committed

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally as of version ``as_of``."""
        versions = self.versions(as_of)
        snapshot = self._snapshots.versions(as_of)[-1:]
        deltas = [v for v in versions if not snapshot or v > snapshot[0]]
        df = self.history(deltas)
        if snapshot:
            df = df.unionByName(self._snapshots.history(snapshot))
        if len(snapshot) + len(deltas) > 1:
            df = latest_per_key(df, self.key, ["version"])
        return df.drop("version")

    def upsert(self, changes: DataFrame, precedence: Sequence[str]) -> None:
        """Commit the latest change for each key, if the key is new or the stored row is older.

        Rows are ordered by the ``precedence`` columns, with nulls lowest. Changes may therefore
        arrive out of order, and reapplying them is idempotent.
        """
        latest_df = latest_per_key(changes, self.key, precedence)
        if self.versions():
            stored_df = self.read().select(
                *self.key, F.struct(*precedence).alias("_stored")
            )
            is_newer = F.col("_stored").isNull() | (
                F.struct(*precedence) > F.col("_stored")
            )
            latest_df = latest_df.join(stored_df, list(self.key), "left").where(
                is_newer
            )
        self.commit(latest_df, self.next_version())


@dataclass(frozen=True)
class EventTable:
    """A partitioned table that deduplicates events across appends.

    Events are deduplicated against the table itself, so there is no growing state store and
    duplicates are detected however late they arrive. Each partition has ``minutes=FIRST-LAST``
    subpartitions, and an append reads only those that overlap its events. The cost of a small
    append therefore scales with the batch rather than the whole day.

    Duplicates of an event must have the same minute and the same non-null ``partition_by`` values,
    which must be safe to use in directory names.
    """

    spark: SparkSession
    path: str
    schema: str
    identity: Sequence[str]
    partition_by: Sequence[str]

    def read(self) -> DataFrame:
        """Read all events."""
        folders = [""] if files.exists(self.spark, self.path) else []
        return _read(self.spark, StructType.fromDDL(self.schema), self.path, folders)

    def append(self, events: DataFrame, time: ColumnOrName | None = None) -> None:
        """Append events that are not yet stored. ``events`` must already be deduplicated.

        An event's minute comes from ``time``. If that is omitted or null, it is derived from the
        last ``identity`` column, which should be a mostly increasing number.
        """
        minute = F.pmod(
            F.shiftright(self.identity[-1], ID_BITS_PER_MINUTE), MINUTES_PER_DAY
        )
        if time is not None:
            minute = F.coalesce(F.hour(time) * 60 + F.minute(time), minute)
        partition = F.concat_ws(
            "/", *(F.concat(F.lit(f"{c}="), c) for c in self.partition_by)
        )
        minutes_df = events.groupBy(partition).agg(F.collect_set(minute))
        partition_minutes = dict(minutes_df.take(MAX_LISTED_PARTITIONS + 1))
        width = _minutes_per_folder(partition_minutes)
        start = minute - minute % width
        batch_df = events.withColumn(
            "minutes", F.concat_ws("-", start, start + width - 1)
        )
        if files.exists(self.spark, self.path):
            stored_df = self._stored_near(partition_minutes)
            batch_df = batch_df.join(
                stored_df, [*self.identity, *self.partition_by], "left_anti"
            )
        output_df = batch_df.to(StructType.fromDDL(f"{self.schema}, minutes string"))
        # Rebalance so small partitions get a single file and large ones are split across tasks.
        partition_cols = [*self.partition_by, "minutes"]
        writer = output_df.hint("rebalance", *partition_cols).write.partitionBy(
            partition_cols
        )
        writer.mode("append").parquet(self.path)

    def _stored_near(self, partition_minutes: Mapping[str, Sequence[int]]) -> DataFrame:
        if len(partition_minutes) > MAX_LISTED_PARTITIONS:
            return self.read()
        folders = []
        for partition, minutes in partition_minutes.items():
            for span in files.partition_values(
                self.spark, f"{self.path}/{partition}", "minutes"
            ):
                start, end = map(int, span.split("-"))
                if any(start <= minute <= end for minute in minutes):
                    folders.append(f"{partition}/minutes={span}")
        return _read(self.spark, StructType.fromDDL(self.schema), self.path, folders)


def _minutes_per_folder(partition_minutes: Mapping[str, Sequence[int]]) -> int:
    """Choose the subpartition width in minutes, given the event minutes in each partition."""
    for width in (1, 60):
        count = sum(
            len({m // width for m in minutes}) for minutes in partition_minutes.values()
        )
        if count <= FOLDERS_PER_APPEND:
            return width
    return MINUTES_PER_DAY
