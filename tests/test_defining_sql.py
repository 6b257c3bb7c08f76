"""Check that every job with a reference SQL query returns exactly that query's result."""

import pytest

from comptoir.jobs import JOBS, get_reference_sql
from tests.compare import NO_BROADCAST, assert_matches_sql, get_physical_plan, settings

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables_with_scalable_plan(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    assert_matches_sql(result_df, JOBS[name], sample_dir)
    assert not [
        step for step in UNSCALABLE_STEPS if step in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_tables_without_broadcast_joins(spark, rough_dir, name):
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(JOBS[name](spark, rough_dir), JOBS[name], rough_dir)


@pytest.mark.parametrize(
    "name",
    [
        "customer_identity_clusters",
        "customer_rfm",
        "decode_events",
        "frequent_itemsets",
        "incremental_daily_revenue",
        "load_reference_tables",
        "payment_mix",
        "product_abc_classes",
        "retail_end_to_end",
        "running_throughput",
        "stream_customer_visits",
        "stream_ingest_sales",
        "stream_low_stock_alerts",
        "stream_sales_rate",
        "write_publish_contacts",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)
