import json

import pytest

from comptoir.domain.messages import CONTACT_TOPIC, STOCK
from comptoir.plans.loading.merges import (
    CustomerDirectory,
    DailyRevenue,
    ShelfStockLevels,
)
from comptoir.sources import files
from tests.builders import at, make_df, message, reading, sale
from tests.compare import rows_of


def make_contact_message(message_id, client_id, name, received_at):
    payload = repr({"client_id": client_id, "email": None, "name": name})
    return message(message_id, CONTACT_TOPIC, payload, received_at=received_at)


def make_stock_message(message_id, product_id, level, event_time):
    event = {
        "type": "stock_update",
        "magasin_id": 1,
        "produit_id": product_id,
        "niveau_stock": level,
    }
    return message(
        message_id,
        STOCK.name,
        json.dumps(event | {"timestamp": event_time.isoformat()}),
    )


def test_contact_merge_handles_duplicate_and_out_of_order_messages(spark, tmp_path):
    target = CustomerDirectory(spark, str(tmp_path))
    target.start(
        make_df(spark, "client", [{"client_id": n, "nom": "old"} for n in (1, 2, 3)])
    )
    newer = [
        make_contact_message(5, 1, None, at(2)),
        make_contact_message(6, 2, "old", at(2)),
        make_contact_message(7, 4, "new", at(2)),
        make_contact_message(8, None, "nobody", at(2)),
    ]
    older = [
        make_contact_message(9, 1, "stale", at(1)),
        make_contact_message(4, 2, "tied", at(2)),
    ]
    for messages in (newer, older + newer[2:]):
        target.merge(make_df(spark, "bus_message", messages))

    assert rows_of(target.outcomes(), "client_id", "name", "outcome", "message_id") == [
        (1, None, "updated", 5),
        (2, "old", "unchanged", 6),
        (3, "old", "unchanged", None),
        (4, "new", "inserted", 7),
    ]
    assert target.table.history(target.table.versions()[2:]).collect() == []
    assert rows_of(target.quarantine.read(), "msg_value") == [(newer[3]["msg_value"],)]


def test_stale_stock_messages_do_not_overwrite_newer_levels(spark, tmp_path):
    target = ShelfStockLevels(spark, str(tmp_path))
    initial_readings = [reading(n, at(2), 50, produit_id=n) for n in (8, 9)]
    target.start(make_df(spark, "releve_stock", initial_readings))
    messages = [
        make_stock_message(1, 8, 7, at(2)),
        make_stock_message(2, 9, 7, at(1)),
        make_stock_message(3, 9, 101, at(3)),
        make_stock_message(4, 10, 0, at(0)),
    ]
    for _ in range(2):
        target.merge(make_df(spark, "bus_message", messages))

    levels = rows_of(target.outcomes(), "produit_id", "niveau_stock", "outcome")
    assert levels == [(8, 7, "updated"), (9, 50, "kept"), (10, 0, "inserted")]
    assert target.table.history(target.table.versions()[2:]).collect() == []
    assert rows_of(target.quarantine.read(), "message_id", "reason") == [(3, "level")]


def test_daily_revenue_is_idempotent_across_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    sales_df = make_df(
        spark, "vente", [sale(1, at(1)), sale(2, at(25)), sale(3, received_at=at(48))]
    )
    for cutoff in (at(48), at(48), at(24)):
        DailyRevenue(spark, str(tmp_path)).advance(sales_df, cutoff)

    def fail_before_commit(*_):
        raise OSError("stopped before the commit")

    target = DailyRevenue(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_before_commit)
        target.advance(sales_df)
    assert target.last_cutoff() == at(48)
    target.advance(sales_df)
    target.advance(sales_df)

    columns = ("sale_date", "sales", "late_sales")
    assert rows_of(target.table.read(), *columns) == [
        (at(0).date(), 2, 1),
        (at(24).date(), 1, 0),
    ]
    [_, correction_version] = target.table.versions()
    assert rows_of(target.table.history([correction_version]), "sale_date") == [
        (at(0).date(),)
    ]
