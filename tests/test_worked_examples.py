"""Test reports against hand-calculated expected rows, independently of their reference SQL."""

from datetime import date
from decimal import Decimal

from comptoir.plans import customers, devices, products, sales, stock
from tests.builders import at, line, reading, sale, write_tables
from tests.compare import rows_of


def make_march_date(day):
    return date(2024, 3, day)


def test_revenue_cube_counts_a_sale_once_in_each_cell(spark, tmp_path):
    basket = [line(1, None), line(1, 2), line(1, -1), line(2, 1, "5.00")]
    data_dir = write_tables(
        tmp_path,
        vente=[
            sale(1, details=basket),
            sale(2, None, magasin_id=9),
            sale(3, details=[None]),
        ],
        magasin=[{"magasin_id": 1, "region": "Nord"}],
        produit=[{"produit_id": 1, "categorie": "Sport"}],
    )
    cube_df = sales.revenue_cube(spark, data_dir)
    assert rows_of(cube_df.where("grain IN ('---', '-C-', 'R-M', 'RCM')")) == [
        ("---", None, None, None, 2, 3, 25),
        ("-C-", None, None, None, 1, 1, 5),
        ("-C-", None, "Sport", None, 2, 2, 20),
        ("R-M", None, None, None, 1, 1, 10),
        ("R-M", "Nord", None, make_march_date(1), 1, 2, 15),
        ("RCM", None, "Sport", None, 1, 1, 10),
        ("RCM", "Nord", None, make_march_date(1), 1, 1, 5),
        ("RCM", "Nord", "Sport", make_march_date(1), 1, 1, 10),
    ]


def test_rfm_scores_count_customers_ranked_strictly_lower(spark, tmp_path):
    # With four customers, outranking 0 to 3 others gives scores of 1 to 4 respectively.
    rows = [
        (1, 0, "5"),
        (2, 0, None),
        (3, 1, "5"),
        (3, 27, "1"),
        (4, 20, "9"),
        (4, 28, "99"),
    ]
    sale_rows = [
        sale(
            n,
            at(days=day),
            client_id=customer_id,
            montant_total=total and Decimal(total),
        )
        for n, (customer_id, day, total) in enumerate(rows)
    ]
    assert rows_of(
        customers.customer_rfm(spark, write_tables(tmp_path, vente=sale_rows))
    ) == [
        (1, 28, 1, 5, 1, 1, 2),
        (2, 28, 1, 0, 1, 1, 1),
        (3, 1, 2, 6, 4, 4, 3),
        (4, 8, 1, 9, 3, 1, 4),
    ]


def test_price_periods_use_most_frequent_daily_price(spark, tmp_path):
    prices_by_day = {0: ["9", "9", "7"], 3: ["9", "12"], 4: ["0", "0", "8"], 9: ["9"]}
    sale_rows = [
        sale(d, at(days=d), details=[line(1, 1, p) for p in prices])
        for d, prices in prices_by_day.items()
    ]
    history_df = products.price_history(spark, write_tables(tmp_path, vente=sale_rows))
    assert rows_of(history_df, "valid_from", "valid_to", "price", "selling_days") == [
        (make_march_date(4), make_march_date(8), 9, 2),
        (make_march_date(8), make_march_date(13), 8, 1),
        (make_march_date(13), None, 9, 1),
    ]


def test_stockout_ends_at_next_valid_positive_reading(spark, tmp_path):
    levels = [(0, 5), (1, 0), (2, 101), (3, 7), (3, 0), (4.5, 30), (6, 0)]
    readings = [reading(n, at(hour), level) for n, (hour, level) in enumerate(levels)]
    data_dir = write_tables(tmp_path, releve_stock=readings)
    assert rows_of(stock.stockout_episodes(spark, data_dir)) == [
        (1, 1, at(1), 2, at(4.5), 30, 12_600),
        (1, 1, at(6), 1, None, None, None),
    ]


def test_device_inactivity_is_reported_only_for_gaps_over_one_day(spark, tmp_path):
    sensor_hours = [(1, 0), (1, 24), (1, 49), (99, 80)]
    readings = [
        reading(n, at(hour), 5, capteur_id=sensor)
        for n, (sensor, hour) in enumerate(sensor_hours)
    ]
    sensors = [{"capteur_id": 1}, {"capteur_id": 2}]
    data_dir = write_tables(tmp_path, releve_stock=readings, capteur=sensors)
    assert rows_of(devices.device_silences(spark, data_dir)) == [
        ("capteur", 1, at(24), at(49), 25 * 3600),
        ("capteur", 1, at(49), None, 31 * 3600),
        ("capteur", 2, None, None, None),
    ]
