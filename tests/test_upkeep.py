from datetime import date, datetime

import pytest

from comptoir.plans.upkeep import compact_sales_table
from comptoir.plans.upkeep.compaction import SalesTable
from comptoir.plans.upkeep.erasure import (
    ABSENT_SINCE,
    SIGNED_UP_BEFORE,
    CustomerRecords,
)
from comptoir.sources.generations import GenerationStore
from tests.builders import at, make_df, line, message, sale, write_tables
from tests.compare import rows_of

SALES = [
    *(sale(hour, at(hour)) for hour in (1, 2, 3, 25, 26, 50)),
    sale(7, None, details=None, montant_total=None),
    sale(8, None, details=[None, line(1)], received_at=at(9)),
]


@pytest.fixture
def second_switch_fails(monkeypatch):
    """Return a function that patches `GenerationStore.advance` to fail on its second call only."""
    original_advance = GenerationStore.advance
    calls = []

    def advance_with_failure(self, draft):
        calls.append(draft)
        if len(calls) == 2:
            raise OSError("stopped")
        original_advance(self, draft)

    return lambda: monkeypatch.setattr(GenerationStore, "advance", advance_with_failure)


def test_compaction_minimizes_files_per_daily_partition(spark, tmp_path):
    assert rows_of(compact_sales_table(spark, write_tables(tmp_path, vente=SALES))) == [
        (None, 2, 2, 10, 2, 2, 1),
        (date(2024, 3, 4), 3, 3, 30, 3, 3, 1),
        (date(2024, 3, 5), 2, 2, 20, 2, 2, 1),
        (date(2024, 3, 6), 1, 1, 10, 1, 1, 1),
    ]


def test_compaction_of_empty_table_returns_no_rows(spark, empty_dir):
    assert compact_sales_table(spark, empty_dir).collect() == []


def test_interrupted_compaction_completes_on_rerun(
    spark, tmp_path, second_switch_fails
):
    sales_df = make_df(spark, "vente", SALES)
    table = SalesTable(spark, str(tmp_path))
    table.land(sales_df.where("sale_id != 3"))
    table.land(sales_df.where("sale_id = 3"))
    second_switch_fails()
    with pytest.raises(OSError, match="stopped"):
        table.compact()
    assert (
        rows_of(table.read(), *sales_df.columns) == rows_of(sales_df)
        and not table.superseded()
    )

    reopened = SalesTable(spark, str(tmp_path))
    reopened.compact()
    files = sorted(reopened.read().inputFiles())
    assert (
        set(reopened.compact().values()) == {1}
        and sorted(reopened.read().inputFiles()) == files
    )
    assert rows_of(reopened.read(), *sales_df.columns) == rows_of(sales_df)
    assert len(reopened.superseded()) == 2


def test_partition_keeps_original_files_if_compacted_data_differs(
    spark, tmp_path, monkeypatch
):
    table = SalesTable(spark, str(tmp_path))
    table.land(make_df(spark, "vente", SALES[:3]))
    original_draft = table._draft
    monkeypatch.setattr(
        table, "_draft", lambda df: original_draft(df.replace("CB", "ESPECE"))
    )
    with pytest.raises(RuntimeError, match="differ"):
        table.compact()
    assert rows_of(table.read(), "mode_paiement") == [("CB",)] * 3


def test_interrupted_erasure_completes_on_rerun_and_purges_old_generations(
    spark, tmp_path, second_switch_fails
):
    # Customer 1 has lapsed, 2 bought exactly on the inactivity cutoff, and 3 has no sign-up date.
    old_date = datetime(2020, 1, 1)
    payload = '{"client_id": 2, "date_achat": "2024-01-01T00:00:00"}'
    data_dir = write_tables(
        tmp_path / "data",
        client=[
            {"client_id": n, "date_inscription": old_date if n < 3 else None}
            for n in (1, 2, 3)
        ],
        contact=[{"client_id": 1}, {"client_id": 1}, {}],
        vente=[sale(1, old_date), sale(2, None)],
        ticket=[{"ticket_id": 1, "client_id": 2, "date_achat": datetime(2024, 2, 1)}],
        bus_message=[
            message(1, "transactions", payload, msg_key=b"1"),
            message(2, "transactions", payload[:-1], msg_key=b"1"),
            message(3, "transactions", None, msg_key=b"01"),
            message(4, "client-topic", b"{'client_id': 1, \xff"),
            message(5, "stray", "{'client_id': 1,", msg_key=b"1"),
        ],
    )
    records = CustomerRecords(spark, str(tmp_path / "records"))
    records.copy_from(data_dir)
    second_switch_fails()
    with pytest.raises(OSError, match="stopped"):
        records.erase(records.lapsed(SIGNED_UP_BEFORE, ABSENT_SINCE))
    assert records.erase(records.lapsed(SIGNED_UP_BEFORE, ABSENT_SINCE)) == []

    def read_stored_values(table, column):
        return [
            row[0]
            for row in rows_of(spark.read.parquet(f"{records.folder}/{table}"), column)
        ]

    assert read_stored_values("erased", "client_id") == [1]
    assert read_stored_values("client", "client_id") == [2, 3]
    assert read_stored_values("contact", "client_id") == [None]
    assert read_stored_values("vente", "client_id") == [None, None]
    assert read_stored_values("bus_message", "message_id") == [1, 3, 5]
    assert read_stored_values("ticket", "generation") == [0]
