from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from comptoir.sources import files, outputs
from comptoir.sources.outputs import EventTable, KeyedTable, VersionedTable
from comptoir.sources.scratch import materialize, new_folder, scope
from comptoir.sources.tables import from_rows
from tests.builders import at
from tests.compare import rows_of

SCHEMA = "id bigint, value string"


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    failing_col = F.when(F.col("id") == 7, F.raise_error(F.lit("lost"))).otherwise(
        "partial"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.commit(spark.range(8).withColumn("value", failing_col), 0)
    assert table.versions() == table.read().collect() == []

    assert table.commit(from_rows(spark, [(1, "first")], SCHEMA), 0)
    assert not table.commit(from_rows(spark, [(2, "again")], SCHEMA), 0)
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(1, "first", 0)]


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], snapshot_every=2)
    for version, rows in enumerate(
        [[(1, "a"), (2, "b")], [(1, None)], [(2, "a"), (3, "c")]]
    ):
        table.commit(from_rows(spark, rows, SCHEMA), version)
    assert rows_of(table.read(as_of=0)) == [(1, "a"), (2, "b")]
    assert rows_of(table.read(as_of=1)) == [(1, None), (2, "b")]
    assert rows_of(table.read()) == [(1, None), (2, "a"), (3, "c")]
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_event_table_completes_partial_append_without_duplicates(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"), SCHEMA, ["id"], ["value"])
    events = [(1, "a"), (2, "a"), (3, "b")]
    for batch in (events[:1], events, [], events):
        table.append(from_rows(spark, batch, SCHEMA))
    assert rows_of(table.read()) == events


def test_append_prunes_partitions_by_event_time(spark, tmp_path, monkeypatch):
    schema = f"{SCHEMA}, time timestamp_ntz"
    table = EventTable(spark, str(tmp_path / "events"), schema, ["id"], ["value"])
    morning_rows = [(n, "day", at(9, n)) for n in range(180)]
    evening_row = (500, "day", at(20))
    for batch in (morning_rows, [evening_row], [morning_rows[70], evening_row]):
        table.append(from_rows(spark, batch, schema), "time")
    with monkeypatch.context() as patch:
        patch.setattr(outputs, "MAX_LISTED_PARTITIONS", 0)
        table.append(from_rows(spark, [evening_row], schema), "time")
    assert rows_of(table.read()) == [*morning_rows, evening_row]

    # Corrupt the morning partitions so that any attempt to read them fails.
    for minute_range in ("540-599", "600-659", "660-719"):
        [path] = tmp_path.glob(f"events/value=day/minutes={minute_range}/*.parquet")
        path.write_bytes(b"broken")
    table.append(from_rows(spark, [evening_row, (501, "day", at(20))], schema), "time")
    assert spark.read.parquet(f"{table.path}/value=day/minutes=1200-1200").count() == 2


def test_scope_cleans_up_only_its_own_scratch_directories(spark):
    outer_dir = new_folder(spark, "test")
    with pytest.raises(KeyError), scope():
        scoped_dir = new_folder(spark, "test")
        raise KeyError
    assert files.exists(spark, outer_dir) and not files.exists(spark, scoped_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_new_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
