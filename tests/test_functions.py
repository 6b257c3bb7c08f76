from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.functions import amounts, labels, times
from comptoir.functions.json_text import message_key
from comptoir.sources.tables import from_rows
from tests.builders import make_df, line, sale

# Includes a nonexistent and an ambiguous local time at the Europe/Paris DST transitions.
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 10, 0, 2, 456),
    datetime(2024, 3, 31, 2, 30, 0, 250_000),
    datetime(2024, 10, 27, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]


def evaluate(spark, column_fn, values, sql_type):
    df = from_rows(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_from_rows_preserves_declared_types_and_nullability(spark):
    df = from_rows(spark, [(1, None), (None, "é")], "id int, name string")
    assert df.dtypes == [("id", "int"), ("name", "string")]
    assert all(field.nullable for field in df.schema)
    assert [tuple(row) for row in df.collect()] == [(1, None), (None, "é")]


def test_iso_text_matches_python_isoformat(spark):
    formatted = evaluate(spark, times.iso_text, [*TIMESTAMPS, None], "timestamp_ntz")
    assert formatted == [*(ts.isoformat() for ts in TIMESTAMPS), None]


def test_epoch_seconds_interprets_timestamps_as_utc(spark):
    seconds = evaluate(spark, times.epoch_seconds, TIMESTAMPS, "timestamp_ntz")
    assert seconds == [
        Decimal(f"{ts.replace(tzinfo=UTC).timestamp():.6f}") for ts in TIMESTAMPS
    ]


def test_instant_conversion_round_trips_exactly(spark):
    def round_trip(ts):
        return times.from_instant(times.to_instant(ts))

    assert evaluate(spark, round_trip, TIMESTAMPS, "timestamp_ntz") == TIMESTAMPS


def test_timestamps_are_floored_to_hours_and_periods(spark):
    hour_starts = evaluate(spark, times.hour_of, TIMESTAMPS, "timestamp_ntz")
    assert hour_starts == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS
    ]
    days = evaluate(
        spark,
        lambda ts: times.period_number(ts, timedelta(1)),
        TIMESTAMPS,
        "timestamp_ntz",
    )
    assert days == [(ts.date() - times.EPOCH).days for ts in TIMESTAMPS]


def test_parse_iso_accepts_only_valid_timestamps_in_strict_format(spark):
    valid = ["2024-02-29T23:59:59", "2024-01-01T00:00:00.5"]
    invalid = [
        *(
            "2023-02-29T10:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T10:00:60",
            "2024-01-01",
        ),
        *(
            "2024-01-01 10:00:00",
            "2024-01-01T10:00:00Z",
            "2024-01-01T10:00:00.1234567",
            "",
        ),
        *("2024-01-01T10:00:00\n", " 2024-01-01T10:00:00", "0000-01-01T00:00:00", None),
    ]
    parsed = evaluate(spark, times.parse_iso, valid + invalid, "string")
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_age_increments_on_birthday(spark):
    birth_dates = [
        date(2005, 2, 28),
        date(2005, 3, 1),
        date(2004, 2, 29),
        date(2023, 3, 1),
        None,
    ]
    ages = evaluate(
        spark, lambda b: times.age_in_years(b, date(2023, 2, 28)), birth_dates, "date"
    )
    assert ages == [18, 17, 18, -1, None]


def test_message_keys(spark):
    assert evaluate(spark, message_key, [7, 0, None], "bigint") == [b"7", b"0", None]
    assert evaluate(spark, message_key, ["é", ""], "string") == ["é".encode(), None]


def test_money_is_rounded_half_up(spark):
    values = [Decimal("2.675"), Decimal("-2.675"), Decimal("2.674")]
    rounded = evaluate(spark, amounts.money, values, "decimal(9,3)")
    assert rounded == [Decimal("2.68"), Decimal("-2.68"), Decimal("2.67")]


def test_basket_totals_are_exact_and_skip_unpriced_lines(spark):
    details_by_total = {
        "44.99": [line(3, 2, "12.50"), line(9, 1, "19.99")],
        "14999.85": [line(product_id, 3, "999.99") for product_id in range(5)],
        "-10.00": [line(1, -1), line(2, None), line(3, 1, None), None],
        "21474836469978525163.53": [line(1, 2**31 - 1, "9999999999.99")],
        "0.00": [],
        None: None,
    }
    sales_df = make_df(
        spark,
        "vente",
        [sale(1, details=details) for details in details_by_total.values()],
    )
    rows = sales_df.select(amounts.basket_total().cast("string")).collect()
    assert [row[0] for row in rows] == list(details_by_total)


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            labels.product_label,
            {" éTÉ  sous-VIDE d'AZIL": "Été Sous-vide D'azil", "x": "X"},
        ),
        (
            labels.store_label,
            {"éTÉ chaud": "Magasin Été chaud", " LYS": "Magasin  lys"},
        ),
        (
            labels.aisle_label,
            {"rayon 007 bis 2": "Rayon 7", "00": "Rayon 0", "r100": "Rayon 100"},
        ),
        (labels.aisle_label, {"9" * 30: f"Rayon {'9' * 30}", "Réserve ٣": None}),
    ],
)
def test_labels(spark, label, cases):
    expected = cases | {"  ": None, "": None, None: None}
    assert evaluate(spark, label, expected, "string") == list(expected.values())


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert evaluate(
        spark, lambda n: amounts.safe_divide(F.lit(1), n), [0, 4], "int"
    ) == [None, 0.25]
