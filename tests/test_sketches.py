"""Compare sketches with exact results, using enough customers to force approximation."""

import shutil

import pytest

from comptoir.plans import sketches
from tests.compare import connect, rows_of, settings


@pytest.fixture(scope="module", params=["rough", "large"])
def data_dir(request, rough_dir, tmp_path_factory):
    if request.param == "rough":
        return rough_dir
    large_dir = shutil.copytree(
        rough_dir, tmp_path_factory.mktemp("large"), dirs_exist_ok=True
    )
    connect(rough_dir).execute(f"""
        COPY (
            SELECT n AS sale_id, (hash(n, 1) % 150000)::BIGINT AS client_id, n % 3 AS magasin_id,
                   TIMESTAMP '2024-01-20' + to_days((2 * (hash(n, 2) % 20))::INT) AS date_achat,
                   (hash(n, 3) % 90000 / 100)::DECIMAL(18, 2) AS montant_total,
                   [{{'produit_id': (200000 / (1 + hash(n, 4) % 200000))::BIGINT}},
                    {{'produit_id': n}}] AS details
            FROM range(200000) numbers(n)
        ) TO '{large_dir}/vente.parquet'""")
    return str(large_dir)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 3)


def test_distinct_customers(spark, data_dir):
    expected = connect(data_dir).sql("""
        SELECT magasin_id, date_trunc('month', date_achat)::DATE AS month, count(*),
               count(DISTINCT client_id)
        FROM vente WHERE client_id + magasin_id IS NOT NULL AND date_achat IS NOT NULL
        GROUP BY CUBE (magasin_id, month) ORDER BY ALL NULLS FIRST""")
    actual = rows_of(sketches.approx_distinct_customers(spark, data_dir))
    for row, expected_row in zip(actual, expected.fetchall(), strict=True):
        assert row[:3] == expected_row[:3] and is_close(row[3], expected_row[3])


def test_sketch_merge_handles_empty_partitions(spark, rough_dir):
    expected = rows_of(sketches.approx_distinct_customers(spark, rough_dir))
    many_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, many_partitions_conf):
        assert rows_of(sketches.approx_distinct_customers(spark, rough_dir)) == expected


def test_basket_quantiles(spark, data_dir):
    expected = connect(data_dir).sql(
        """
        SELECT magasin_id, list(montant_total ORDER BY montant_total) FROM vente
        WHERE magasin_id IS NOT NULL AND montant_total IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    actual = rows_of(sketches.approx_basket_quantiles(spark, data_dir))
    for row, (store_id, totals) in zip(actual, expected.fetchall(), strict=True):
        assert row[:2] == (store_id, len(totals))
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            ranks = (rank for rank, total in enumerate(totals, 1) if total == estimate)
            assert (
                min(abs(r - quantile * len(totals)) for r in ranks)
                <= 0.001 * len(totals) + 1
            )


def test_best_sellers(spark, data_dir):
    counts = connect(data_dir).sql("""
        SELECT line.produit_id AS id, count(*) FROM (SELECT unnest(details) AS line FROM vente)
        WHERE id IS NOT NULL GROUP BY id""")
    expected = dict(counts.fetchall())
    total = sum(expected.values())
    actual = rows_of(sketches.approx_best_sellers(spark, data_dir))
    assert {row[0] for row in actual} >= {
        p for p, count in expected.items() if count >= 0.002 * total
    }
    for product_id, estimate, total_lines in actual:
        assert total_lines == total and expected[product_id] >= 0.001 * total
        assert abs(estimate - expected[product_id]) <= 0.0005 * total


def test_store_overlap(spark, data_dir):
    stores = connect(data_dir).sql("""
        SELECT magasin_id, list(client_id) FROM vente JOIN magasin USING (magasin_id)
        WHERE client_id IS NOT NULL GROUP BY 1""")
    customers = {store_id: set(ids) for store_id, ids in stores.fetchall()}
    actual = rows_of(sketches.approx_store_overlap(spark, data_dir))
    assert [r[:2] for r in actual] == sorted(
        (a, b) for a in customers for b in customers if a < b
    )
    for a, b, approx_intersection, approx_union in actual:
        exact_union = len(customers[a] | customers[b])
        assert 0 <= approx_intersection <= approx_union and is_close(
            approx_union, exact_union
        )
        assert (
            abs(approx_intersection - len(customers[a] & customers[b]))
            <= 0.05 * exact_union + 3
        )


def test_rolling_active_customers(spark, data_dir):
    expected = connect(data_dir).sql("""
        WITH sold AS (SELECT client_id, date_achat::DATE AS day FROM vente WHERE client_id NOTNULL)
        SELECT last, count(*) FILTER (day = last), count(DISTINCT client_id) FILTER (day = last),
               count(DISTINCT client_id) FILTER (day > last - 7), count(DISTINCT client_id)
        FROM (SELECT DISTINCT day AS last FROM sold) JOIN sold ON day BETWEEN last - 27 AND last
        GROUP BY 1 ORDER BY 1""")
    actual = rows_of(sketches.approx_rolling_active_customers(spark, data_dir))
    for row, expected_row in zip(actual, expected.fetchall(), strict=True):
        assert row[:2] == expected_row[:2] and all(
            map(is_close, row[2:], expected_row[2:])
        )


def test_empty_input_returns_only_grand_total(spark, empty_dir):
    results = {
        job: rows_of(getattr(sketches, job)(spark, empty_dir))
        for job in sketches.__all__
    }
    assert results.pop("approx_distinct_customers") == [(None, None, 0, 0)]
    assert not any(results.values())
