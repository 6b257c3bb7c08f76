"""Market basket analysis. A basket is the set of products in one sale, regardless of size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import baskets
from comptoir.functions.amounts import zero_if_null, safe_divide
from comptoir.operators.components import with_components
from comptoir.operators.itemsets import frequent_sets
from comptoir.operators.pagerank import pagerank
from comptoir.operators.pairs import symmetrize_pairs, pair_counts, pair_statistics
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import read_table, read_tables

MIN_SHARED_BASKETS = 3


def association_rules(
    sales: DataFrame, min_shared_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Compute support, confidence and lift for co-purchased product pairs, in both directions."""
    pairs = pair_statistics(baskets(sales), min_shared_baskets)
    total_baskets = F.col("all_baskets")
    confidence = safe_divide("together", "baskets_a")
    return symmetrize_pairs(pairs, ("baskets_a", "baskets_b")).select(
        F.col("a").alias("produit_id"),
        F.col("b").alias("other_id"),
        "together",
        safe_divide("together", total_baskets).alias("support"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("baskets_b", total_baskets)).alias("lift"),
    )


def affinity_groups(
    sales: DataFrame,
    products: DataFrame,
    min_shared_baskets: int = MIN_SHARED_BASKETS,
    jaccard_denominator: int = 10,
) -> DataFrame:
    """Assign each product to its connected component in the graph of strong co-purchase links.

    Two catalogue products have an edge if they share at least ``min_shared_baskets`` baskets and
    the Jaccard similarity of their basket sets is at least ``1 / jaccard_denominator``.
    """
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    pairs = pair_statistics(baskets(sales), min_shared_baskets)
    edges = strong_pairs = materialize(
        pairs.where(F.col("together") * jaccard_denominator >= union_size).select(
            "a", "b"
        )
    )
    catalogue = products.select("produit_id")
    for join_key, other_key in (("a", "b"), ("b", "a")):
        known_ids = catalogue.toDF(join_key)
        edges = skew_join(
            edges,
            known_ids,
            join_key,
            spread_by=other_key,
            how="inner",
            sample_from=strong_pairs,
        )

    degrees = symmetrize_pairs(edges).groupBy(F.col("a").alias("produit_id")).count()
    components = with_components(catalogue, "produit_id", edges).join(
        degrees, "produit_id", "left"
    )
    return components.select(
        "produit_id",
        F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
        zero_if_null("count").alias("links"),
    )


def compute_product_pagerank(sales: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared basket count."""
    edges = materialize(
        pair_counts(baskets(sales)).withColumnRenamed("together", "weight")
    )
    return pagerank(edges).withColumnRenamed("node", "produit_id")


def find_frequent_bundles(
    sales: DataFrame, min_baskets: int = 10, support_denominator: int = 2000
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_denominator``.
    """
    baskets_df = baskets(sales)
    total_baskets, max_basket_size = baskets_df.agg(
        F.count("*"), F.max(F.array_size("items"))
    ).first()
    return frequent_sets(
        baskets_df,
        max(min_baskets, math.ceil(total_baskets / support_denominator)),
        max_basket_size,
    ).select(
        F.array_join(F.col("itemset").cast("array<string>"), ",").alias("produit_ids"),
        F.array_size("itemset").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products bought together, with support, confidence and lift, for cross-selling."""
    return association_rules(read_table(spark, data_dir, "vente"))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with strong co-purchase affinity, for shelf placement."""
    return affinity_groups(*read_tables(spark, data_dir, "vente", "produit"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph, to identify anchor products."""
    return compute_product_pagerank(read_table(spark, data_dir, "vente"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are often bought together, as candidates for bundles."""
    return find_frequent_bundles(read_table(spark, data_dir, "vente"))
