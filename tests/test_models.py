"""Evaluate models on holdout data and on small synthetic tables with known results."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from comptoir.domain.values import CATEGORIES
from comptoir.plans import models
from comptoir.plans.models.customers import repeat_probabilities
from comptoir.plans.models.forecasts import forecast_daily_sales, forecast_head_counts
from comptoir.plans.models.lost_sales import PRIOR_UNITS
from comptoir.sources.tables import read_table, read_tables
from tests.builders import at, line, reading, sale, write_tables
from tests.compare import connect, rows_of


def make_product(product_id, category="Sport", price="10.00"):
    return {"produit_id": product_id, "categorie": category, "prix": Decimal(price)}


@pytest.mark.parametrize("name", models.__all__)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(models, name)(spark, empty_dir).collect() == []


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    buyers = models.customer_segments(spark, sample_dir).toPandas()
    log_spend = np.log1p(buyers.spend.astype(float).clip(lower=0))
    features = buyers[["recency_days"]].assign(
        sales=np.log1p(buyers.sales), spend=log_spend
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.3 * (features**2).sum().sum()
    assert list(log_spend.groupby(buyers.segment).mean().sort_values().index) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_identical_customers_share_one_segment(spark, tmp_path):
    data_dir = write_tables(tmp_path, vente=[sale(n, client_id=n) for n in range(7)])
    assert rows_of(models.customer_segments(spark, data_dir), "segment") == [(0,)] * 7


def test_repeat_purchase_scores_meet_auc_and_brier_thresholds(spark, sample_dir):
    scores_df = models.repeat_purchase_scores(spark, sample_dir)
    expected = connect(sample_dir).sql(
        """
        SELECT client_id, count(*) FILTER (date_achat < '2024-03-04') AS prior,
               bool_or(date_achat::DATE BETWEEN '2024-03-04' AND '2024-03-31')
        FROM vente WHERE client_id IS NOT NULL GROUP BY 1 HAVING prior > 0 ORDER BY 1"""
    )
    assert (
        rows_of(scores_df, "client_id", "prior_sales", "bought") == expected.fetchall()
    )

    probability, bought = np.array(
        rows_of(scores_df, "probability", "bought"), dtype=float
    ).T
    concordance = np.sign(probability[bought == 1][:, None] - probability[bought == 0])
    assert (concordance.mean() + 1) / 2 >= 0.74
    assert np.mean((probability - bought) ** 2) <= 0.9 * bought.var()


def test_future_sales_do_not_leak_into_repeat_purchase_scores(spark, rough_dir):
    sales_df = read_table(spark, rough_dir, "vente")
    cutoff = date(2024, 3, 4)
    with_future, without_future = (
        dict(
            rows_of(repeat_probabilities(input_df, cutoff), "client_id", "probability")
        )
        for input_df in (sales_df, sales_df.where("date_achat < '2024-03-04'"))
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)
    assert all(0 <= probability <= 1 for probability in without_future.values())


def test_store_forecast_outperforms_mean_baseline(spark, sample_dir):
    conn = connect(sample_dir, forecast=models.store_sales_forecast(spark, sample_dir))
    [(row_count, error_ratio, min_forecast, all_valid)] = conn.sql(
        """
        SELECT count(*),
               sum((forecast_sales - actual_sales) ^ 2) / sum((baseline_sales - actual_sales) ^ 2),
               min(forecast_sales),
               bool_and(actual_sales = sold AND abs(baseline_sales - before / 77) < 1e-9
                        AND (before > 0 OR forecast_sales = 0))
        FROM (SELECT forecast.*, count(*) FILTER (date_achat::DATE = sale_date) AS sold,
                     count(*) FILTER (date_achat < '2024-03-18') AS before
              FROM forecast LEFT JOIN vente USING (magasin_id) GROUP BY ALL)"""
    ).fetchall()
    assert row_count == 14 * len(conn.table("magasin"))
    assert error_ratio <= 0.8 and min_forecast >= 0 and all_valid


def test_footfall_forecast_outperforms_mean_baseline(spark, sample_dir):
    conn = connect(sample_dir, forecast=models.footfall_forecast(spark, sample_dir))
    [(row_count, error_ratio, all_valid)] = conn.sql("""
        WITH counts AS (SELECT DISTINCT * FROM frequentation WHERE nombre_clients BETWEEN 0 AND 15),
             hours AS (SELECT camera_id, date_trunc('hour', event_time) AS hour_start,
                              avg(nombre_clients) AS heads FROM counts GROUP BY ALL)
        SELECT count(forecast_heads),
               sum((forecast_heads - heads) ^ 2) / sum((mean - heads) ^ 2),
               bool_and(forecast_heads BETWEEN 0 AND 15 AND actual_heads IS NOT DISTINCT FROM heads)
        FROM forecast LEFT JOIN hours USING (camera_id, hour_start),
             (SELECT avg(nombre_clients) AS mean FROM counts WHERE event_time < '2024-03-18')
        """).fetchall()
    assert row_count == 14 * 24 * len(conn.table("camera"))
    assert error_ratio <= 0.7 and all_valid


def test_future_events_do_not_leak_into_forecasts(spark, rough_dir):
    table_names = ("vente", "magasin", "frequentation", "camera")
    sales, stores, counts, cameras = read_tables(spark, rough_dir, *table_names)
    start = date(2024, 3, 18)

    def run_forecasts(sales, counts):
        daily_df = forecast_daily_sales(sales, stores, date(2024, 1, 1), start, 14)
        hourly_df = forecast_head_counts(counts, cameras, start, 14)
        return [row[2] for row in rows_of(daily_df) + rows_of(hourly_df)]

    expected = run_forecasts(
        sales.where(sales.date_achat < start), counts.where(counts.event_time < start)
    )
    assert run_forecasts(sales, counts) == pytest.approx(expected, rel=1e-9)
    assert all(0 <= forecast < math.inf for forecast in expected)


def test_category_predictions_meet_holdout_accuracy_threshold(spark, sample_dir):
    rows = models.product_category_fill(spark, sample_dir).collect()
    assert len(rows) == len(connect(sample_dir).table("produit"))
    for row in rows:
        labelled_split = "train" if row.produit_id % 5 else "test"
        assert row.split == (labelled_split if row.categorie in CATEGORIES else "fill")
        assert row.predicted_category in CATEGORIES
    assert (
        np.mean(
            [r.predicted_category == r.categorie for r in rows if r.split == "test"]
        )
        >= 0.7
    )


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    products = [
        make_product(1),
        make_product(5, "Livres") | {"nom": "Roman"},
        {"produit_id": 7},
    ]
    filled_df = models.product_category_fill(
        spark, write_tables(tmp_path, produit=products)
    )
    assert rows_of(filled_df, "predicted_category") == [("Sport",)] * 3


def test_word_hash_collisions_are_independent_of_catalogue_size(spark, tmp_path):
    words = ["".join(letters) for letters in permutations("abcdef")][:200]
    labelled = [
        make_product(1) | {"nom": " ".join(words[:100])},
        make_product(2, "Livres") | {"nom": " ".join(words[100:])},
    ]
    unlabelled = [
        make_product(10 + n, None) | {"nom": word} for n, word in enumerate(words)
    ]
    filled_df = models.product_category_fill(
        spark, write_tables(tmp_path, produit=labelled + unlabelled)
    )
    predicted = [
        row[1] for row in rows_of(filled_df, "produit_id", "predicted_category")
    ]
    assert predicted[2:] == ["Sport"] * 100 + ["Livres"] * 100


def split_purchases_at_cutoff(spark, data_dir):
    """Return the known product IDs each customer bought before, and on or after, 2024-03-18."""
    sales_df, products_df = read_tables(spark, data_dir, "vente", "produit")
    product_ids = {row.produit_id for row in products_df.collect()}
    before, after = defaultdict(set), defaultdict(set)
    for row in sales_df.dropna(subset=["client_id", "date_achat", "details"]).collect():
        if bought := {item.produit_id for item in row.details if item} & product_ids:
            (before if row.date_achat < datetime(2024, 3, 18) else after)[
                row.client_id
            ] |= bought
    return before, after


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    anomalies = {
        "amount": {"montant_total": Decimal("9000.00")},
        "basket": {"details": [line(1, 80)]},
        "hour": {"date_achat": at(3)},
        "store": {"magasin_id": 2},
        "payment": {"mode_paiement": "ESPECE"},
        "price": {"details": [line(1, 1, "0.10")]},
    }
    normal_sales = [sale(n, at(10, days=n)) for n in range(40)]
    # The hour and store that are anomalous for customer 1 are normal for customer 2.
    normal_sales += [sale(n, at(3), client_id=2, magasin_id=2) for n in range(40, 80)]
    anomalous_sales = [
        sale(100 + n, at(10), **overrides)
        for n, overrides in enumerate(anomalies.values())
    ]
    customers = [{"client_id": 1}, {"client_id": 2}]
    sales = [*normal_sales, *anomalous_sales, sale(200, at(10), client_id=3)]
    data_dir = write_tables(
        tmp_path, vente=sales, client=customers, produit=[make_product(1)]
    )

    scored = rows_of(
        models.sale_anomaly_scores(spark, data_dir), "sale_id", "score", "main_reason"
    )
    assert [reason for _, _, reason in scored[80:]] == [*anomalies, "card"]
    assert min(score for _, score, _ in scored[80:]) > 3 * max(
        score for _, score, _ in scored[:80]
    )


def test_every_sale_in_dirty_data_gets_finite_anomaly_score(spark, rough_dir):
    scored = rows_of(models.sale_anomaly_scores(spark, rough_dir), "sale_id", "score")
    assert [row[:1] for row in scored] == rows_of(
        read_table(spark, rough_dir, "vente"), "sale_id"
    )
    assert all(-1e-9 <= score < math.inf for _, score in scored)


def test_lost_sales_estimate_matches_held_out_sales(spark, tmp_path):
    # Both products sell one unit per opening hour for four weeks. Product 1 is out of stock
    # for two full days (20 lost sales) and product 2 for one night (no lost sales).
    hours = [(day, 9 <= hour < 19) for day in range(28) for hour in range(24)]
    sales = [
        sale(n, at(n, 30), details=[line(2)] if day in (9, 10) else [line(1), line(2)])
        for n, (day, is_open) in enumerate(hours)
        if is_open
    ]
    footfall_readings = [
        {
            "reading_id": n,
            "camera_id": 1,
            "nombre_clients": 9 * is_open,
            "event_time": at(n),
        }
        for n, (_, is_open) in enumerate(hours)
    ]
    levels = [
        (1, 0, 50),
        (1, 9 * 24, 0),
        (1, 11 * 24, 50),
        (2, 0, 50),
        (2, 20, 0),
        (2, 32, 50),
    ]
    data_dir = write_tables(
        tmp_path,
        vente=sales,
        releve_stock=[
            reading(n, at(h), v, produit_id=p) for n, (p, h, v) in enumerate(levels)
        ],
        frequentation=footfall_readings,
        camera=[{"camera_id": 1, "magasin_id": 1}],
        produit=[make_product(1)],
    )
    day_stockout, night_stockout = sorted(
        models.lost_sales_estimate(spark, data_dir).collect()
    )
    assert (day_stockout.empty_hours, night_stockout.empty_hours) == (48, 12)
    assert day_stockout.lost_units == pytest.approx(20, rel=0.02)
    assert float(day_stockout.lost_revenue) == pytest.approx(200, rel=0.02)
    assert night_stockout.lost_units < 0.5 and night_stockout.lost_revenue is None


def test_demand_includes_sales_before_first_reading_and_in_stores_without_readings(
    spark, tmp_path
):
    # Product 1 sells once an hour for a week in store 1, then is out of stock for 504 hours.
    # Product 2 is never in stock there, but sells in store 2, which has no sensors.
    sales = [sale(n, at(n, 30)) for n in range(168)]
    sales += [
        sale(200 + n, at(n), magasin_id=2, details=[line(2), line(3)])
        for n in range(100)
    ]
    readings = [reading(1, at(168), 0), reading(2, at(0), 0, produit_id=2)]
    data_dir = write_tables(tmp_path, vente=sales, releve_stock=readings)
    actual = rows_of(
        models.lost_sales_estimate(spark, data_dir), "produit_id", "lost_units"
    )
    # Store 1 sells 0.25 units an hour, so the 504 hours account for 126 of the chain's 368 units.
    prior_rate = 0.25 * 168 / (368 - 126)
    smoothed_rate = prior_rate * (168 + PRIOR_UNITS) / (prior_rate * 168 + PRIOR_UNITS)
    assert actual == [
        (1, pytest.approx(504 * smoothed_rate)),
        (2, pytest.approx(672 * 0.25 * 100 / 200)),
    ]


def test_lost_sales_are_non_negative_on_dirty_data(spark, rough_dir):
    rows = models.lost_sales_estimate(spark, rough_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) > 0
    assert all(
        0 < row.empty_hours <= 91 * 24 and 0 <= row.lost_units < math.inf
        for row in rows
    )
