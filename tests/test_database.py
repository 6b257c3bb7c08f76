from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from comptoir.domain.events import get_in_stock_products
from comptoir.plans.loading.contacts import (
    CONTACT_TABLE,
    deliver_contacts,
    reconcile_contacts,
)
from comptoir.plans.loading.export import export_tables, profile_columns
from comptoir.plans.loading.reference import read_id_mappings, validate_and_load
from comptoir.sources.bus import FolderBus, PublishError
from comptoir.sources.database import FolderDatabase, JdbcDatabase, scratch_database
from comptoir.sources.tables import (
    SCHEMAS,
    from_rows,
    read_reference_tables,
    read_table,
)
from tests.builders import make_df
from tests.compare import get_physical_plan, rows_of

CONTACTS = [{"client_id": 1, "name": "D'Azil"}] * 2 + [{"client_id": -(2**63)}, {}]


@pytest.fixture
def derby(spark):
    with scratch_database(spark) as database:
        yield database


@pytest.fixture(params=["jdbc", "folder"])
def database(request, spark, tmp_path):
    if request.param == "jdbc":
        return request.getfixturevalue("derby")
    return FolderDatabase(spark, str(tmp_path / "database"))


def test_redelivery_appends_and_publishes_duplicate_rows(spark, database, tmp_path):
    bus = FolderBus(spark, str(tmp_path / "bus"))
    for _ in range(2):
        assert deliver_contacts(make_df(spark, "contact", CONTACTS), database, bus) == 4
    counts = rows_of(
        reconcile_contacts(database, bus), "client_id", "table_copies", "topic_copies"
    )
    assert counts == [(None, 2, 2), (-(2**63), 2, 2), (1, 4, 4)]


def test_failed_publish_raises_and_keeps_written_rows(spark, derby, tmp_path):
    (tmp_path / "file").touch()
    unwritable_bus = FolderBus(spark, str(tmp_path / "file" / "bus"))
    with pytest.raises(PublishError):
        deliver_contacts(make_df(spark, "contact", CONTACTS), derby, unwritable_bus)
    assert derby.count(CONTACT_TABLE) == 4


def test_load_is_atomic_when_last_table_fails(spark, database):
    failing_df = spark.range(3).withColumn(
        "value", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        database.load({"first": spark.range(3), "last": failing_df})
    assert not database.has_table("first") and not database.has_table("last")

    database.load({"first": spark.range(3)})
    with pytest.raises(ValueError, match="already loaded"):
        database.load({"other": spark.range(1), "first": spark.range(5)})
    assert database.count("first") == 3 and not database.has_table("other")


def test_constraint_violation_on_commit_rolls_back_entire_load(spark, derby):
    derby.execute(
        'CREATE TABLE "kept" ("id" BIGINT)',
        'CREATE TABLE "last" ("id" INT PRIMARY KEY)',
    )
    ids_df = spark.range(3)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        derby.load({"new": ids_df, "kept": ids_df, "last": ids_df.union(ids_df)})
    assert derby.count("kept") == derby.count("last") == 0
    tables_df = spark.read.jdbc(derby.url, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert rows_of(tables_df, "TABLENAME") == [("kept",), ("last",)]


def test_task_retry_does_not_duplicate_rows_in_target(spark, derby, monkeypatch):
    original_write = JdbcDatabase._write
    write_counts = [2, 1]

    def write_with_retry(self, table, df):
        for _ in range(write_counts.pop(0)):
            original_write(self, table, df)

    monkeypatch.setattr(JdbcDatabase, "_write", write_with_retry)
    derby.append("ids", spark.range(5))
    assert derby.count("ids") == 5 and not write_counts


def test_partitioned_read_returns_all_rows_and_pushes_down_filters(
    spark, derby, rough_dir
):
    products_df = read_table(spark, rough_dir, "produit")
    derby.load({"produit": products_df})
    for connections in (1, 3):
        database = JdbcDatabase(
            spark, derby.url, {}, connections, rows_per_connection=1
        )
        jdbc_df = database.read("produit", SCHEMAS["produit"])
        assert jdbc_df.rdd.getNumPartitions() == connections
        assert rows_of(jdbc_df) == rows_of(products_df)
    plan = get_physical_plan(get_in_stock_products(jdbc_df))
    assert "*GreaterThan(stock,0)" in plan
    assert "ReadSchema: struct<produit_id:bigint,prix:decimal(12,2)>" in plan


def test_rejected_rows_are_quarantined_with_failed_rule_names(
    spark, rough_dir, tmp_path
):
    database = FolderDatabase(spark, str(tmp_path / "database"))
    quarantine_path = str(tmp_path / "rejected")
    validate_and_load(
        read_reference_tables(spark, rough_dir),
        database,
        quarantine_path,
        date(2024, 3, 31),
    )
    rejected_cameras_df = spark.read.parquet(quarantine_path).where(
        "table_name = 'camera'"
    )
    assert rows_of(rejected_cameras_df, "row_id", "broken_rules", "row_json") == [
        (0, "store", '{"camera_id":0,"magasin_id":999}'),
        (4, "store", '{"camera_id":4}'),
    ]


def test_jdbc_partitions_are_balanced_despite_outliers_nulls_and_skew(spark, derby):
    ids = [*range(300), *[None] * 300, *[7] * 300, -(2**63), 2**63 - 1]
    rows = [("x" * (n % 50), n, client_id) for n, client_id in enumerate(ids)]
    derby.load({"wide": from_rows(spark, rows, "name string, n int, id long")})
    derby.load({"texts": from_rows(spark, [row[:1] for row in rows], "name string")})
    jdbc_options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    database = JdbcDatabase(
        spark, derby.url, jdbc_options, connections=6, rows_per_connection=1
    )
    for df in (
        database.read("wide"),
        database.read("wide", None, "id"),
        database.read("texts"),
    ):
        assert Counter(map(tuple, df.collect())) == Counter(
            r[: len(df.columns)] for r in rows
        )
        assert (
            max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())
            < 260
        )
    with pytest.raises(ValueError, match="no integer column"):
        database.read("wide", partition_by="name")


def test_identity_column_continues_after_loaded_ids(spark, derby):
    derby.execute(
        'CREATE TABLE "t" ("id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, "n" INT)'
    )
    derby.load({"t": spark.range(1, 4)})
    derby.execute('INSERT INTO "t" ("n") VALUES (9)')
    assert rows_of(derby.read("t"))[-1] == (4, 9)


def test_generated_ids_link_each_camera_to_its_store(spark, database, rough_dir):
    tables = read_reference_tables(spark, rough_dir)
    database.load_generating_ids(tables)
    mappings = read_id_mappings(database).collect()
    for name, source_df in tables.items():
        table_mappings = [row for row in mappings if row.table_name == name]
        assert sorted((row.source_id,) for row in table_mappings) == rows_of(
            source_df, f"{name}_id"
        )
        assert len({row.new_id for row in table_mappings} - {None}) == len(
            table_mappings
        )
    customers_df = database.read("client").select(
        "source_id", *tables["client"].columns[1:]
    )
    assert rows_of(customers_df) == rows_of(tables["client"])

    stores = {
        row.source_id: (row.new_id, row.source_id)
        for row in mappings
        if row.table_name == "magasin"
    }
    cameras = {
        row.source_id: row[-2:] for row in mappings if row.table_name == "camera"
    }
    assert cameras == {
        camera_id: stores.get(store_id, (None, None))
        for camera_id, store_id in rows_of(tables["camera"])
    }
    if isinstance(database, JdbcDatabase):
        database.execute('INSERT INTO "camera" ("magasin_id") VALUES (1)')
        assert (
            database.read("camera").select("camera_id").distinct().count()
            == len(cameras) + 1
        )


def test_export_discovers_copies_and_profiles_tables(spark, database, tmp_path):
    schema = "Name string, born date, seen timestamp_ntz, price decimal(12,2), n int"
    rows = [
        ("é", date(1999, 1, 2), datetime(2024, 1, 2, 3, 4, 5), Decimal("9.50"), 10)
    ] * 2
    rows += [
        ("", None, datetime(2024, 1, 2, 3, 4, 5, 600), Decimal("10.00"), 9),
        (None,) * 5,
    ]
    people_df = from_rows(spark, rows, schema)
    database.load({"People": people_df, "none": spark.range(0)})
    exported_tables = export_tables(database, str(tmp_path / "copy"))
    assert rows_of(exported_tables["People"]) == rows_of(people_df)
    assert rows_of(profile_columns(exported_tables)) == [
        ("none", "id", "integer", 0, 0, 0, None, None),
        ("people", "born", "date", 4, 2, 1, "1999-01-02", "1999-01-02"),
        ("people", "n", "integer", 4, 1, 2, "9", "10"),
        ("people", "name", "text", 4, 1, 2, "", "é"),
        ("people", "price", "decimal", 4, 1, 2, "9.50", "10.00"),
        (
            "people",
            "seen",
            "timestamp",
            4,
            1,
            2,
            *(f"2024-01-02T03:04:05.000{n}00" for n in (0, 6)),
        ),
    ]
