import pytest
from pyspark.sql import functions as F

from comptoir.operators import presence
from comptoir.operators.skew import skew_join, sample_for_skew
from tests.compare import NO_BROADCAST, get_physical_plan, rows_of, settings


def make_skewed_fact_df(spark, count):
    """Build a fact DataFrame where half of the rows have key 1 and a quarter have a null key."""
    row_id = F.col("id")
    join_key = F.when(row_id % 2 == 0, 1).when(row_id % 4 == 1, row_id % 300)
    return spark.range(count, numPartitions=32).withColumn("key", join_key)


def make_dimension_df(spark):
    return spark.range(200).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(spark, how):
    fact_df = make_skewed_fact_df(spark, 2_000)
    duplicate_dim_df = make_dimension_df(spark).union(
        make_dimension_df(spark).where("key < 50")
    )
    with settings(spark, NO_BROADCAST):
        joined_df = skew_join(fact_df, duplicate_dim_df, "key", spread_by="id", how=how)
        assert rows_of(joined_df) == rows_of(fact_df.join(duplicate_dim_df, "key", how))


@pytest.mark.parametrize("spread_by", ["id", "key"], ids=["distinct rows", "copies"])
def test_salted_join_splits_hot_key_across_partitions(spark, spread_by):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    fact_df = make_skewed_fact_df(spark, 40_000)
    with settings(spark, NO_BROADCAST | no_coalesce_conf):
        joined_df = skew_join(
            fact_df, make_dimension_df(spark), "key", spread_by=spread_by
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("value"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000 / 3


def test_dimension_is_broadcast_only_within_size_threshold(spark):
    fact_df = make_skewed_fact_df(spark, 100)
    assert "_salt" not in get_physical_plan(
        skew_join(fact_df, make_dimension_df(spark), "key", spread_by="id")
    )
    large_dim_df = spark.range(10**12).withColumnRenamed("id", "key")
    assert "SortMergeJoin" in get_physical_plan(
        skew_join(fact_df, large_dim_df, "key", spread_by="id")
    )


def test_skew_sample_size_does_not_grow_with_table_size(spark):
    small_count, large_count = (
        sample_for_skew(spark.range(count)).count() for count in (10**5, 10**7)
    )
    assert large_count == pytest.approx(small_count, rel=0.25)


@pytest.mark.parametrize(
    ("words", "most_passed"), [(presence.BITMAP_WORDS, 301), (1, 1_000)]
)
def test_bitmap_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(presence, "BITMAP_WORDS", words)
    keys_df = spark.range(300).select(F.col("id").cast("int"))
    candidates, unmatched = map(
        rows_of, presence.split_by_bitmap_filter(spark.range(1_000), keys_df, ["id"])
    )
    assert sorted(candidates + unmatched) == [(n,) for n in range(1_000)]
    assert candidates[:300] == rows_of(keys_df) and len(candidates) <= most_passed


@pytest.mark.parametrize(("keys", "is_tested"), [(0, True), (40, True), (300, False)])
def test_nearly_saturated_bitmap_skips_broadcast_and_second_scan(
    spark, monkeypatch, keys, is_tested
):
    monkeypatch.setattr(presence, "BITMAP_WORDS", 1)
    candidates_df, unmatched_df = presence.split_by_bitmap_filter(
        spark.range(1_000), spark.range(keys), ["id"]
    )
    assert (
        ("Broadcast" in get_physical_plan(candidates_df))
        == ("Range" in get_physical_plan(unmatched_df))
        == is_tested
    )
    assert (
        unmatched_df.where(F.col("id") < keys).isEmpty()
        and candidates_df.union(unmatched_df).count() == 1_000
    )
