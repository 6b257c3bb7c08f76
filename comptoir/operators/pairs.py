"""Exact co-occurrence counts for items in baskets.

A basket is a row with a ``basket_id`` and an ascending array of distinct ``items``. A regular
basket yields a bounded number of pairs, which are generated and partially aggregated within its
task before the shuffle. A bulk basket would yield a quadratic number, so it is handled separately:
it is expanded only as far as the threshold requires, in tiles distributed across the cluster.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.combine import union_all
from comptoir.operators.ranking import top_n_per_key
from comptoir.operators.skew import skew_join
from comptoir.session import shuffle_parallelism
from comptoir.sources.scratch import materialize, materialize_with_metrics

TILE_SIZE = 256


def symmetrize_pairs(pairs: DataFrame, *extra_swaps: tuple[str, str]) -> DataFrame:
    """Emit each row in both directions, swapping ``a`` with ``b`` and each ``extra_swaps`` pair."""
    swaps = {"a": "b", **dict(extra_swaps)}
    swaps |= {right: left for left, right in swaps.items()}
    swapped = F.struct(*(F.col(other).alias(name) for name, other in swaps.items()))
    other_columns = (name for name in pairs.columns if name not in swaps)
    return pairs.select(F.inline(F.array(F.struct(*swaps), swapped)), *other_columns)


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Generate all pairs ``a < b`` with ``a`` from the ``left`` array and ``b`` from ``right``."""
    exploded = tiles.select(F.explode("left").alias("a"), "right")
    return exploded.select("a", F.explode("right").alias("b")).where(
        F.col("a") < F.col("b")
    )


def _split_into_tiles(baskets: DataFrame, width: int) -> DataFrame:
    """Split baskets into chunks of ``width`` items, pairing each with itself and later chunks."""
    size, step = F.array_size("items"), F.lit(width)
    starts = baskets.withColumn("i", F.explode(F.sequence(F.lit(1), size, step)))
    starts = starts.withColumn("j", F.explode(F.sequence("i", size, step)))
    tiles = starts.select(
        F.xxhash64("basket_id", "i", "j").alias("tile"),
        F.slice("items", F.col("i"), step).alias("left"),
        F.slice("items", F.col("j"), step).alias("right"),
    )
    return tiles.repartition(shuffle_parallelism(baskets.sparkSession), "tile")


def _count_pairs(*pairs: DataFrame) -> DataFrame:
    return union_all(pairs).groupBy("a", "b").agg(F.count("*").alias("together"))


def _count_with_prefix_filter(
    pairs: DataFrame, bulk: DataFrame, min_together: int, width: int
) -> DataFrame:
    """Count the pairs that can reach ``min_together``, with minimal expansion of bulk baskets.

    Uses prefix filtering, as in set-similarity joins. Each item is removed from its
    ``min_together - 1`` largest bulk baskets. Two items that share enough baskets both remain in
    the smallest shared one, so they still form a candidate pair. The deferred baskets are then
    checked for the candidate pairs only.
    """
    basket_items = bulk.select(
        "basket_id",
        F.array_size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    largest_first = [F.desc("size"), F.desc("basket_id")]
    deferred = top_n_per_key(basket_items, ["item"], largest_first, min_together - 1)
    deferred = deferred.select("basket_id", "item", F.lit(True).alias("deferred"))
    basket_items = materialize(
        basket_items.join(deferred, ["basket_id", "item"], "left").fillna(False)
    )

    # collect_list is bounded: a regrouped basket is never larger than its input row.
    pruned = basket_items.where(~F.col("deferred")).groupBy("basket_id")
    pruned = pruned.agg(F.sort_array(F.collect_list("item")).alias("items"))
    candidates = materialize(
        _count_pairs(pairs, _explode_tile_pairs(_split_into_tiles(pruned, width)))
    )

    deferred_items = basket_items.where("deferred").select(
        F.col("item").alias("a"), "basket_id"
    )
    probes = skew_join(
        symmetrize_pairs(candidates), deferred_items, "a", spread_by="b", how="inner"
    )
    matches = probes.join(
        basket_items.withColumnRenamed("item", "b"), ["basket_id", "b"]
    )
    # A basket deferred for both items matches in both directions, so count it only once.
    deferred_pairs = matches.where(
        ~F.col("deferred") | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.lit(1).alias("together"),
    )
    return (
        union_all([candidates, deferred_pairs])
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def pair_counts(
    baskets: DataFrame,
    min_together: int = 1,
    width: int = TILE_SIZE,
    largest: int | None = None,
) -> DataFrame:
    """Return the pairs ``a < b`` whose basket count ``together`` is at least ``min_together``.

    Baskets with more than ``width`` items are handled as bulk baskets; ``width`` does not affect
    the result. Pass the maximum basket size as ``largest`` to skip the scan for bulk baskets.
    """
    is_bulk = F.array_size("items") > width
    regular = baskets.where(~is_bulk)
    bulk = baskets.where(is_bulk)
    pairs = _explode_tile_pairs(regular.select("items", "items").toDF("left", "right"))
    if bulk.isEmpty() if largest is None else largest <= width:
        counts = _count_pairs(pairs)
    elif min_together <= 1:
        counts = _count_pairs(
            pairs, _explode_tile_pairs(_split_into_tiles(bulk, width))
        )
    else:
        counts = _count_with_prefix_filter(
            pairs, materialize(bulk), min_together, width
        )
    return counts.where(F.col("together") >= min_together)


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    items = baskets.select(F.explode("items").alias("item"))
    return items.groupBy("item").agg(F.count("*").alias("baskets"))


class BasketStats(NamedTuple):
    """Materialized :func:`item_counts`, the total basket count and the maximum basket size."""

    items: DataFrame
    baskets: int
    largest: int


def compute_basket_stats(baskets: DataFrame) -> BasketStats:
    """Count items and baskets in one pass. Every basket must be non-empty."""
    items = baskets.select(F.posexplode("items").alias("place", "item")).groupBy("item")
    item_stats = items.agg(
        F.count("*").alias("baskets"),
        F.count_if(F.col("place") == 0).alias("opened"),
        F.max("place").alias("place"),
    )
    materialized, metrics = materialize_with_metrics(
        item_stats, baskets=F.sum("opened"), largest=F.max("place") + 1
    )
    return BasketStats(
        materialized.select("item", "baskets"),
        metrics["baskets"] or 0,
        metrics["largest"] or 0,
    )


def pair_statistics(baskets: DataFrame, min_together: int) -> DataFrame:
    """Return :func:`pair_counts` with ``baskets_a``, ``baskets_b`` and ``all_baskets`` counts."""
    basket_stats = compute_basket_stats(baskets)
    pair_stats = pairs = materialize(
        pair_counts(baskets, min_together, largest=basket_stats.largest)
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        side_counts = basket_stats.items.toDF(side, f"baskets_{side}")
        pair_stats = skew_join(
            pair_stats, side_counts, side, spread_by=other_side, sample_from=pairs
        )
    all_baskets = F.lit(basket_stats.baskets).alias("all_baskets")
    return pair_stats.select(
        "a", "b", "together", "baskets_a", "baskets_b", all_baskets
    )
