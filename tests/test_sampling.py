from math import sqrt

import pytest
from pyspark.sql import functions as F

from comptoir.operators.sampling import (
    assign_random_choice,
    assign_weighted_label,
    draw_per_group,
    thin,
)
from comptoir.plans import sampling
from tests.compare import connect, rows_of

SAMPLERS = {
    "per_group": lambda df, seed: draw_per_group(df, "kind", "id", 5, seed),
    "thin": lambda df, seed: thin(df, "kind", {"0": 0.3, "1": 0.2}, "id", seed),
    "label": lambda df, seed: assign_weighted_label(df, {"A": 3, "B": 1}, "id", seed),
    "from_table": lambda df, seed: assign_random_choice(
        df, "id", df.toDF("c", "k"), "c", seed
    ),
}


def make_population_df(spark, count):
    return spark.range(count).withColumn("kind", (F.col("id") % 2).cast("string"))


def assert_binomial(successes, trials, probability):
    std_dev = sqrt(trials * probability * (1 - probability))
    assert abs(successes - trials * probability) <= 5 * std_dev + 1


@pytest.mark.parametrize("name", SAMPLERS)
def test_sample_depends_on_seed_but_not_partitioning_or_row_order(spark, name):
    df = make_population_df(spark, 300)
    sample = rows_of(SAMPLERS[name](df, 42))
    assert sample == rows_of(
        SAMPLERS[name](df.repartition(5).sortWithinPartitions(-df.id), 42)
    )
    assert sample != rows_of(SAMPLERS[name](df, 43))


@pytest.mark.parametrize("name", ["thin", "label"])
def test_adding_rows_does_not_change_results_for_existing_rows(spark, name):
    small_sample, large_sample = (
        rows_of(SAMPLERS[name](make_population_df(spark, count), 42))
        for count in (200, 400)
    )
    assert small_sample == [row for row in large_sample if row[0] < 200]


def test_sales_are_sampled_uniformly_per_customer(spark, sample_dir):
    conn = connect(sample_dir, drawn=sampling.sample_per_group(spark, sample_dir))
    groups = conn.sql("""
        SELECT count(*), list(draw_no ORDER BY draw_no) FILTER (draw_no), max(group_size)
        FROM vente LEFT JOIN drawn USING (client_id, sale_id)
        WHERE client_id IS NOT NULL GROUP BY client_id""").fetchall()
    assert groups == [
        (size, list(range(1, min(size, 5) + 1)), size) for size, _, _ in groups
    ]
    assert len(conn.table("drawn")) == sum(min(size, 5) for size, _, _ in groups)

    [(sample_size, mean_relative_rank)] = conn.sql("""
        SELECT count(*), avg((place - 0.5) / group_size)
        FROM (SELECT sale_id, rank() OVER (PARTITION BY client_id ORDER BY sale_id) AS place
              FROM vente)
        JOIN drawn USING (sale_id) WHERE group_size > 5""").fetchall()
    assert abs(mean_relative_rank - 0.5) <= 1.5 / sqrt(sample_size)


def test_each_feed_is_sampled_at_configured_rate_in_every_month(spark, sample_dir):
    conn = connect(sample_dir, kept=sampling.sample_by_rate(spark, sample_dir))
    monthly_stats = conn.sql("""
        SELECT count(kept.reading_id), count(*), rate::DOUBLE
        FROM (SELECT 'stock_update', reading_id, event_time, niveau_stock, received_at, 0.3
              FROM releve_stock
              UNION SELECT 'frequentation', reading_id, event_time, nombre_clients, received_at, 0.2
              FROM frequentation) r(kind, id, time, value, received_at, rate)
        LEFT JOIN kept ON (kind, id, time, value)
            IS NOT DISTINCT FROM (event_type, reading_id, event_time, reading_value)
        GROUP BY rate, month(received_at)""").fetchall()
    for stats in monthly_stats:
        assert_binomial(*stats)
    assert sum(sample_size for sample_size, _, _ in monthly_stats) == len(
        conn.table("kept")
    )
    assert len(conn.table("kept").distinct()) == len(conn.table("kept"))


def test_experiment_group_sizes_match_weights(spark, sample_dir):
    assigned_df = sampling.assign_weighted(spark, sample_dir)
    sizes = dict(assigned_df.groupBy("label").count().collect())
    assert sum(sizes.values()) == len(connect(sample_dir).table("client"))
    assert sizes.keys() == {"A", "B", "C"}
    for label, probability in {"A": 0.6, "B": 0.2, "C": 0.2}.items():
        assert_binomial(sizes[label], sum(sizes.values()), probability)


def test_vouchers_are_uniformly_distributed_over_in_stock_products(spark, sample_dir):
    conn = connect(sample_dir, given=sampling.assign_from_table(spark, sample_dir))
    voucher_counts = conn.sql("""
        SELECT count(client_id) FROM produit p
        LEFT JOIN given g ON g.produit_id = p.produit_id AND g.prix IS NOT DISTINCT FROM p.prix
        WHERE stock > 0 GROUP BY p.produit_id""").fetchall()
    customer_count = len(conn.table("client"))
    product_count = len(voucher_counts)
    assert (
        sum(count for (count,) in voucher_counts)
        == customer_count
        == len(conn.table("given"))
    )
    expected_count = customer_count / product_count
    chi_square = sum(
        (count - expected_count) ** 2 / expected_count for (count,) in voucher_counts
    )
    assert abs(chi_square - product_count) <= 6 * sqrt(2 * product_count) + 10


def test_random_choice_from_empty_table_returns_nulls(spark):
    result_df = assign_random_choice(
        spark.range(2), "id", spark.range(0).toDF("choice"), "choice", 1
    )
    assert rows_of(result_df) == [(0, None), (1, None)]
