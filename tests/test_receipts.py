from decimal import Decimal

import pytest

from comptoir.plans import messages
from comptoir.plans.messages.incremental import IncrementalPublisher
from comptoir.sources.bus import ENVELOPE_COLUMNS, FolderBus, PublishError
from tests.builders import MONDAY, at, reading, write_tables
from tests.compare import assert_matches_sql, rows_of


def make_receipt_tables(data_dir, ticket_ids, lines, price="10.00", **extra_tables):
    """Write receipt tables where product 1 costs `price` and product 2 has an extreme price."""
    products = [(1, price), (2, "9999999999.00")]
    return write_tables(
        data_dir,
        client=[{"client_id": 1}],
        magasin=[{"magasin_id": 1}],
        produit=[
            {"produit_id": n, "prix": Decimal(prix), "stock": 1} for n, prix in products
        ],
        ticket=[
            {"ticket_id": n, "client_id": 1, "magasin_id": 1, "date_achat": MONDAY}
            for n in ticket_ids
        ],
        ticket_ligne=[
            {
                "ticket_id": ticket_id,
                "line_no": n,
                "produit_id": product_id,
                "quantite": quantity,
            }
            for n, (ticket_id, product_id, quantity) in enumerate(lines)
        ],
        **extra_tables,
    )


def test_ticket_with_overflowing_total_is_withheld_and_others_are_published(
    spark, tmp_path
):
    data_dir = make_receipt_tables(tmp_path, [1, 2], [(1, 1, 3), (2, 2, 2**31 - 1)])
    published_df = messages.publish_sales(spark, data_dir)
    assert rows_of(published_df, "ticket_id", "montant_total") == [(1, 30)]
    withheld_df = messages.withheld_tickets(spark, data_dir)
    assert rows_of(withheld_df, "ticket_id", "reasons") == [(2, "total")]
    assert_matches_sql(withheld_df, messages.withheld_tickets, data_dir)


def test_orphan_lines_are_filtered_before_nesting(spark, tmp_path, monkeypatch):
    original_nest_lines = messages.receipts.nest_lines
    line_counts = []

    def nest_lines_spy(lines, header):
        line_counts.append(lines.count())
        return original_nest_lines(lines, header)

    monkeypatch.setattr(messages.receipts, "nest_lines", nest_lines_spy)
    data_dir = make_receipt_tables(tmp_path, [1], [(1, 1, 1)] + [(99, 1, 1)] * 20_000)
    assert rows_of(messages.sale_records(spark, data_dir), "ticket_id") == [(1,)]
    assert line_counts == [1]


def test_unacknowledged_run_is_resent_unchanged_then_only_new_rows_are_published(
    spark, tmp_path, monkeypatch
):
    bus = FolderBus(spark, str(tmp_path / "bus"))
    original_publish = FolderBus.publish
    publisher = IncrementalPublisher(spark, str(tmp_path / "state"), bus)

    def publish_without_ack(self, envelopes):
        original_publish(self, envelopes)
        raise PublishError("no answer")

    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(FolderBus, "publish", publish_without_ack)
        publisher.run(make_receipt_tables(tmp_path / "monday", [5, 6], [(5, 1, 1)]))
    lines = [(5, 1, 1), (2, 1, 1)]
    readings = [reading(5, at(1), 7)] * 2
    updated_dir = make_receipt_tables(
        tmp_path / "tuesday", [5, 6, 2], lines, "11.00", releve_stock=readings
    )
    assert [publisher.run(updated_dir), publisher.run(updated_dir)] == [3, 0]

    sent_messages = rows_of(bus.read(), *ENVELOPE_COLUMNS)
    assert (len(sent_messages), len(set(sent_messages))) == (4, 3)
    actual = rows_of(publisher.read(), "source_id", "run_no", "montant_total")
    assert actual == [(2, 2, 11), (5, 1, 10), (5, 2, None)]
    assert rows_of(publisher.withheld.history([2]), "ticket_id", "reasons") == [
        (6, "lines")
    ]
