import pytest

from comptoir.cli import COMMANDS, main
from comptoir.plans.sales import store_revenue
from comptoir.sources.bus import FolderBus
from comptoir.sources.database import scratch_database
from tests.builders import make_df, message
from tests.compare import assert_matches_sql


@pytest.fixture
def comptoir(spark, tiny_dir, tmp_path):
    """Run a command on the tiny tables, with the test's own bus and a target named after it."""
    options = {
        command.__name__.replace("_", "-"): names for command, names in COMMANDS.items()
    }

    def run(command, *arguments):
        places = {
            "--data": tiny_dir,
            "--bus": tmp_path / "bus",
            "--target": tmp_path / command,
        }
        given = [
            f"{name}={place}"
            for name, place in places.items()
            if name in options[command]
        ]
        return main([command, *arguments, *given])

    return run


def count(spark, path):
    return spark.read.parquet(str(path)).count()


def test_the_load_exits_with_0_and_a_failed_load_with_1(spark, comptoir):
    with scratch_database(spark) as database:
        assert comptoir("load-reference", "--database", database.url) == 0
        stores = database.count("magasin")
        assert comptoir("load-reference", "--database", database.url) == 1
        assert database.count("magasin") == stores > 0
        assert comptoir("publish-sales", "--snapshot-from", database.url) == 0
        assert (
            comptoir("export", "--database", database.url, "--jdbc-class", "no.Such")
            == 1
        )
        assert comptoir("export", "--database", database.url, "--connections", "2") == 0
    assert comptoir("load-reference", "--database", "jdbc:nowhere:retail") == 1


def test_every_message_is_landed_or_quarantined_once(spark, comptoir, tmp_path):
    assert comptoir("publish-contacts", "--database", str(tmp_path / "database")) == 0
    for command in (
        "publish-sales",
        "publish-sensors",
        "ingest-sales",
        "ingest-sensors",
    ):
        assert comptoir(command) == 0
    assert comptoir("archive") == 0
    tables = ["sales/sales", "sales/quarantine", "sensors/stock", "sensors/footfall"]
    consumed = sum(
        count(spark, tmp_path / f"ingest-{t}") for t in [*tables, "sensors/quarantine"]
    )
    published = count(spark, tmp_path / "bus")
    assert consumed == published - count(spark, tmp_path / "bus/topic=client-topic")
    assert count(spark, tmp_path / "archive/messages") == published

    landed = count(spark, tmp_path / "ingest-sales/sales")
    assert comptoir("replay-archive", "--archive", str(tmp_path / "archive")) == 0
    assert comptoir("ingest-sales") == 0
    assert count(spark, tmp_path / "bus") == 2 * published
    assert count(spark, tmp_path / "ingest-sales/sales") == landed


def test_two_producers_on_one_topic_lose_no_sale_and_a_stray_topic_is_archived(
    spark, comptoir, tmp_path
):
    FolderBus(spark, str(tmp_path / "bus")).publish(
        make_df(spark, "bus_message", [message(1, "stray", "?")])
    )
    for command in ("publish-sales", "fan-out", "ingest-sales", "archive"):
        assert comptoir(command) == 0
    published = count(spark, tmp_path / "bus/topic=transactions")
    assert count(spark, tmp_path / "archive/messages") == published + 1

    assert comptoir("replay-archive", "--archive", str(tmp_path / "archive")) == 0
    assert comptoir("ingest-sales") == 0
    landed = count(spark, tmp_path / "ingest-sales/sales")
    assert landed + count(spark, tmp_path / "ingest-sales/quarantine") == published
    assert (
        comptoir("ingest-sales", "--replay", "--limits", '{"max_quantity": null}') == 0
    )
    assert count(spark, tmp_path / "ingest-sales/sales") > landed


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("merge-contacts", "directory"),
        ("merge-stock", "levels"),
        ("daily-revenue --cutoff 2024-02-01", "."),
        ("monitor store-footfall", "results"),
        ("monitor sales-rate --backfill", "results"),
        ("fan-out", "sales"),
        ("publish-new --ack-timeout 5", "withheld"),
        (
            "erase-lapsed --signed-up-before 2024-01-01 --absent-since 2024-03-25",
            "erased",
        ),
    ],
)
def test_a_command_fills_its_table(spark, comptoir, tmp_path, command, table):
    assert comptoir(*command.split()) == 0
    assert count(spark, tmp_path / command.split()[0] / table) > 0


def test_any_job_can_be_written_out(spark, comptoir, tiny_dir, tmp_path):
    assert comptoir("run", "store_revenue", "--output", str(tmp_path / "report")) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")), store_revenue, tiny_dir
    )
    assert comptoir("run", "store_revenue", "--output", str(tmp_path / "report")) == 1
