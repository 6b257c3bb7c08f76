"""Tests for message encoding and decoding. All corrupted messages here are synthetic."""

import ast
import json
import random
import sys
import warnings
from datetime import datetime
from decimal import Decimal

import pytest

from comptoir.domain.messages import (
    CONTACT_TOPIC,
    FOOTFALL,
    SALES,
    STOCK,
    decode_contacts,
    encode_contacts,
    encode_rows,
)
from comptoir.operators.combine import reconcile
from comptoir.plans.messages import encode_sales
from comptoir.sources.tables import read_table
from tests.builders import make_df, message

PURCHASE_TIME_JSON = '"date_achat": "2024-03-04T10:00:00"'

VALID_PAYLOADS = [
    f"{{{PURCHASE_TIME_JSON}}}",
    f' \n{{ "client_id" : 9223372036854775807 ,{PURCHASE_TIME_JSON}}}\r\n',
    f'{{{PURCHASE_TIME_JSON}, "client_id": null, "montant_total": null, "mode_paiement": null}}',
    f'{{{PURCHASE_TIME_JSON}, "details": [null, {{}}, {{"prix_unitaire": 3}}], "metadata": {{}}}}',
    f'{{{PURCHASE_TIME_JSON}, "other": {{"montant_total": "text", "x": [1, {{}}]}}, "unparsed": 1, "items": 2}}',
    f'{{{PURCHASE_TIME_JSON}, "montant_total": 1.25e1, "mode_paiement": "\\u00e9\\"]}}"}}',
    f'{{{PURCHASE_TIME_JSON}, "_seal": "a"}}',
    f'{{{PURCHASE_TIME_JSON}, "trace": "{"é" * 100_000}"}}',
]
INVALID_PAYLOADS_BY_REASON = {
    "empty": [None, b""],
    "not_utf8": [f'{{{PURCHASE_TIME_JSON}, "mode_paiement": "é"}}'.encode("latin-1")],
    "malformed": [
        *(
            "null",
            "[]",
            "ping",
            " ",
            "12",
            f"[{{{PURCHASE_TIME_JSON}}}]",
            f"{{{PURCHASE_TIME_JSON}",
            f"{{{PURCHASE_TIME_JSON},}}",
        ),
        *(
            f"{{{PURCHASE_TIME_JSON}}}{suffix}"
            for suffix in (" x", "}", "{}", ",{}", "]}", ',{"_seal":0}]}')
        ),
        f'{{{PURCHASE_TIME_JSON}}},{{"client_id":0}}]}}',
        "{'date_achat': '2024-03-04T10:00:00'}",
        '{"date_achat": 20240304}',
        *(
            f"{{{PURCHASE_TIME_JSON}, {field}}}"
            for field in (
                '"client_id": "7"',
                '"client_id": ""',
                '"client_id": 7.5',
                '"client_id": true',
                '"client_id": 9223372036854775808',
                '"montant_total": "12.50"',
                '"montant_total": "12,50"',
                '"montant_total": true',
                '"montant_total": NaN',
                '"montant_total": 1e30',
                '"montant_total": {"v": 3}',
                '"mode_paiement": 5',
                '"mode_paiement": ["CB"]',
                '"details": {}',
                '"details": [3]',
                '"details": [{"quantite": 2147483648}]',
                '"details": [{}, {"prix_unitaire": "3"}]',
                '"metadata": []',
                '"metadata": {"source": 1}',
                '"metadata": {"timestamp": "1"}',
            )
        ),
    ],
    "bad_time": ["{}", '{"date_achat": null}', '{"date_achat": "2024-02-30T10:00:00"}'],
}


def decoded(spark, topic, decode, payloads):
    messages = [
        message(message_id, topic, payload)
        for message_id, payload in enumerate(payloads)
    ]
    return sorted(decode(make_df(spark, "bus_message", messages)).collect())


def test_decodes_well_formed_edge_case_sales(spark):
    rows = decoded(spark, SALES.name, SALES.decode, VALID_PAYLOADS)
    assert [(row.reason, row.date_achat) for row in rows] == [
        (None, datetime(2024, 3, 4, 10))
    ] * len(VALID_PAYLOADS)


def test_invalid_sales_have_rejection_reason_and_null_fields(spark):
    cases = [
        (payload, reason)
        for reason, payloads in INVALID_PAYLOADS_BY_REASON.items()
        for payload in payloads
    ]
    rows = decoded(spark, SALES.name, SALES.decode, [payload for payload, _ in cases])
    assert [
        (payload, row.reason) for (payload, _), row in zip(cases, rows, strict=True)
    ] == cases
    assert {row[name] for row in rows for name in SALES.row_schema.names} == {None}


def test_extra_decimals_are_rounded_half_up(spark):
    totals = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "2.6749": "2.67",
        "1005e-3": "1.01",
        "7": "7.00",
    }
    payloads = [
        f'{{{PURCHASE_TIME_JSON}, "montant_total": {total}}}' for total in totals
    ]
    rows = decoded(spark, SALES.name, SALES.decode, payloads)
    assert [str(row.montant_total) for row in rows] == list(totals.values())


@pytest.mark.parametrize(
    ("topic", "table", "identity"),
    [
        (SALES, "vente", "sale_id"),
        (STOCK, "releve_stock", "reading_id"),
        (FOOTFALL, "frequentation", "reading_id"),
    ],
)
def test_encode_decode_round_trip(spark, rough_dir, topic, table, identity):
    events_df = topic.stamp(
        read_table(spark, rough_dir, table).dropna(subset=topic.time_column)
    )
    decoded_df = topic.decode(topic.encode(events_df, identity))
    expected_df = events_df.withColumnRenamed(identity, "message_id")
    columns = ["message_id", *topic.row_schema.names]
    assert (
        reconcile(expected_df.select(columns), decoded_df.select(columns)).collect()
        == []
    )


def test_sale_payloads_round_trip_through_python_json_parser(spark, rough_dir):
    rows = read_table(spark, rough_dir, "vente").collect()
    sales_by_id = {row.sale_id: row.asDict(recursive=True) for row in rows}
    for sale_id, key, payload in encode_sales(spark, rough_dir).collect():
        sale = sales_by_id.pop(sale_id)
        expected = {name: sale[name] for name in SALES.schema.names}
        expected["date_achat"] = sale["date_achat"] and sale["date_achat"].isoformat()
        assert json.loads(payload, parse_float=Decimal) == expected
        assert key == (None if sale["client_id"] is None else str(sale["client_id"]))
    assert not sales_by_id


def test_encode_rows_serializes_any_table_as_json(spark):
    ticket = {"ticket_id": 1, "date_achat": datetime(2024, 1, 2, 3, 4, 5, 6)}
    tickets_df = make_df(spark, "ticket", [ticket])
    [(_, topic, key, payload)] = encode_rows(
        tickets_df.drop("magasin_id"), "tickets"
    ).collect()
    assert (topic, key) == ("tickets", None)
    assert json.loads(payload) == {
        "ticket_id": 1,
        "client_id": None,
        "date_achat": "2024-01-02T03:04:05.000006",
        "mode_paiement": None,
    }


def make_edge_case_contacts():
    rng = random.Random(5)
    special_chars = "'\"\\\t\n\r\x00\x07\x7f\x85\xa0\xad\u200d\u2028\ufeff\ufffe\U000e0001 xuN0é🌿🫠{},:$"

    def make_random_text():
        random_chars = (
            chr(rng.randrange(0xE000, sys.maxunicode)),
            chr(rng.randrange(0xD800)),
        )
        return "".join(rng.choices([*special_chars, *random_chars], k=rng.randrange(8)))

    names = [None, "", "None", "\\x41", "a'b" * 30_000, "\n" * 30_000]
    names += [make_random_text() for _ in range(500)]
    ids = [None, 0, -4, 2**63 - 1]
    return [
        {"client_id": rng.choice(ids), "email": make_random_text(), "name": name}
        for name in names
    ]


def test_contact_encoding_matches_python_repr(spark):
    contacts = make_edge_case_contacts()
    messages = encode_contacts(make_df(spark, "contact", contacts)).collect()
    assert [row.msg_value.decode() for row in messages] == [
        repr(row) for row in contacts
    ]
    assert {row.msg_key for row in messages} == {None}


def test_contact_decoding_matches_python_literal_eval(spark):
    payloads = [repr(contact) for contact in make_edge_case_contacts()]
    payloads += [
        r"""{'client_id': 1, 'email': '\a\b\f\v\0\101\777\q\8', 'name': "\"\'\u00e9\U0001f33f"}""",
        r"""{'client_id': 1, 'email': '\N{BULLET}\\N{x}', 'name': '\N{no-break space}\N{HERB}'}""",
        """ {"client_id":1,'email' :'a\\\nb',\n'name':None } """,
    ]
    rows = decoded(spark, CONTACT_TOPIC, decode_contacts, payloads)
    actual = [
        {name: row[name] for name in ("client_id", "email", "name")} for row in rows
    ]
    with warnings.catch_warnings(action="ignore"):
        assert actual == [ast.literal_eval(payload.strip()) for payload in payloads]
    assert {row.reason for row in rows} == {None}


def test_malformed_contact_payloads_are_rejected(spark):
    names = ["'open", "'a'b'", "'a\nb'", r"'\x4'", r"'\ud800'", r"'\U00110000'"]
    names += ["5", "null", "'a\\'", r"'\N{NO SUCH NAME}'", r"'\N{}'", r"'\N'"]
    payloads = [f"{{'client_id': 1, 'email': None, 'name': {name}}}" for name in names]
    payloads += [
        f"{{'client_id': {n}, 'email': None, 'name': None}}"
        for n in ("'1'", "1.0", "True")
    ]
    payloads += [
        "{'client_id': 1, 'email': None}",
        "{'client_id': 1, 'email': None, 'name': None}}",
    ]
    rows = decoded(spark, CONTACT_TOPIC, decode_contacts, payloads)
    assert [(row.reason, row.client_id) for row in rows] == [("malformed", None)] * len(
        payloads
    )
