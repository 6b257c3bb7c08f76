"""Check physical plans for column pruning, predicate pushdown, and shuffle and scan counts."""

import re
from contextlib import contextmanager

import pytest

from comptoir.jobs import JOBS
from tests.compare import NO_BROADCAST, get_physical_plan, settings


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("explode_lines", 0),
        ("validate_sales", 0),
        ("validate_dimensions", 0),
        ("basket_total_audit", 0),
        ("assign_weighted", 0),
        ("preview_sales", 0),
        ("store_revenue", 1),
        ("reconcile_write", 1),
        ("orphan_keys", 1),
        ("sale_records", 1),
    ],
)
def test_number_of_shuffles(spark, tiny_dir, name, shuffles):
    plan = get_physical_plan(JOBS[name](spark, tiny_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("store_revenue", ["details", "metadata", "client_id", "adresse"]),
        ("basket_profile", ["produit_id", "prix_unitaire"]),
        ("orphan_keys", ["quantite", "prix_unitaire", "received_at"]),
        ("stock_at_sale", ["quantite", "prix_unitaire", "montant_total"]),
        ("approx_best_sellers", ["quantite", "prix_unitaire", "sale_id"]),
    ],
)
def test_scans_prune_unused_columns_and_nested_fields(spark, tiny_dir, name, unread):
    schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", get_physical_plan(JOBS[name](spark, tiny_dir)))
    )
    assert schemas and not [column for column in unread if column in schemas]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("in_stock_products", "GreaterThan(stock,0)"),
        ("store_revenue_trend", "LessThan(date_achat,2024-04-01T00:00)"),
        ("footfall_weekly_profile", "LessThanOrEqual(nombre_clients,15)"),
        ("message_key_audit", "EqualTo(topic,transactions)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, tiny_dir, name, pushed):
    filters = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(JOBS[name](spark, tiny_dir))
    )
    assert pushed in " ".join(filters)


@pytest.mark.parametrize("name", ["sample_per_group", "top_products_per_store"])
def test_partial_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(JOBS[name](spark, tiny_dir))
    )


def test_filter_on_decoded_messages_does_not_reparse_json(spark, tiny_dir):
    assert (
        get_physical_plan(JOBS["message_key_audit"](spark, tiny_dir)).count("from_json")
        == 1
    )


@contextmanager
def counted_scans(spark, table):
    """Yield a list that is populated on exit with one entry per scan of `table` in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    spark.range(1).collect()
    drain_listener_bus()
    baseline_id = status_store.executionsList().last().executionId()
    yield scans
    drain_listener_bus()
    for execution_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
        scans += [
            desc
            for desc in descriptions
            if desc.startswith("FileScan") and f"/{table}." in desc
        ]


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("stock_at_sale", "vente", 2),
        ("product_pair_rules", "vente", 2),
        ("revenue_cube", "vente", 2),
        ("customer_summary", "vente", 4),
        ("decode_events", "bus_message", 1),
        ("load_reference_tables", "client", 2),
    ],
)
def test_largest_table_scan_count_is_within_limit(
    spark, tiny_dir, joins, name, table, most
):
    with settings(spark, joins), counted_scans(spark, table) as scans:
        JOBS[name](spark, tiny_dir).collect()
    assert 1 <= len(scans) <= most
