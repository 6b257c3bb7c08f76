"""Level-wise frequent itemset mining (Apriori; Agrawal and Srikant, VLDB 1994).

Pairs come from :func:`pair_counts`, which avoids expanding bulk baskets. A frequent itemset is then
extended only with later items in the basket that form a frequent pair with each of its items. Each
level uses map-side partial aggregation and can spill to disk, whereas FP-growth would have to hold
an item's entire conditional tree in the memory of one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.combine import union_all
from comptoir.operators.pairs import symmetrize_pairs, pair_counts
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize, materialize_with_metrics


def _prune_baskets(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep items in at least two frequent pairs, then count identical baskets of 3+ items."""
    item_degrees = symmetrize_pairs(pairs).groupBy("a").count()
    eligible_items = materialize(item_degrees.where(F.col("count") > 1).select("a"))
    basket_items = baskets.where(F.array_size("items") > 2)
    basket_items = basket_items.select("basket_id", F.explode("items").alias("a"))
    basket_items = skew_join(
        basket_items, eligible_items, "a", spread_by="basket_id", how="inner"
    )
    # collect_list is bounded: a regrouped basket is never larger than its input row.
    pruned = basket_items.groupBy("basket_id").agg(
        F.sort_array(F.collect_list("a")).alias("rest")
    )
    return (
        pruned.where(F.array_size("rest") > 2)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``itemset`` by one item ``a``, producing a row for each item in ``rest``."""
    extended = F.concat("itemset", F.array("a"))
    return itemsets.withColumn("a", F.explode("rest")).withColumn("itemset", extended)


def _prune_candidates(candidates: DataFrame, successors: DataFrame) -> DataFrame:
    """Restrict ``rest`` to the last added item's frequent successors, dropping rows with none."""
    joined = skew_join(candidates, successors, "a", spread_by="rest", how="inner")
    remaining = F.array_intersect("followers", "rest").alias("rest")
    return materialize(
        joined.select("itemset", remaining, "baskets").where(F.array_size("rest") > 0)
    )


def frequent_sets(
    baskets: DataFrame, min_baskets: int, max_basket_size: int | None = None
) -> DataFrame:
    """Find each sorted ``itemset`` of two or more integers in at least ``min_baskets`` baskets.

    ``max_basket_size`` is the size of the largest basket, if known.
    """
    pair_support = pair_counts(baskets, min_baskets, largest=max_basket_size)
    pairs, metrics = materialize_with_metrics(pair_support, sets=F.count("*"))
    levels = [pairs.select(F.array("a", "b"), "together").toDF("itemset", "baskets")]
    successors = materialize(
        pairs.groupBy("a").agg(F.collect_list("b").alias("followers"))
    )
    pruned = materialize(_prune_baskets(baskets, pairs)).withColumn(
        "itemset", F.slice("rest", 1, 0)
    )
    frequent = _extend_itemsets(_prune_candidates(_extend_itemsets(pruned), successors))
    # A frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
    while metrics["sets"] >= len(levels) + 2:
        candidates = _extend_itemsets(_prune_candidates(frequent, successors))
        counts = candidates.groupBy("itemset").agg(F.sum("baskets").alias("baskets"))
        level, metrics = materialize_with_metrics(
            counts.where(F.col("baskets") >= min_baskets), sets=F.count("*")
        )
        levels.append(level)
        itemsets = level.select("itemset")
        frequent = skew_join(
            candidates, itemsets, "itemset", spread_by="rest", how="inner"
        )
    return union_all(levels)
