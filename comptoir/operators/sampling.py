"""Deterministic sampling and random assignment. Results depend only on the seed and row ids."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.draws import random_bits, random_fraction
from comptoir.operators.ordered import with_row_number
from comptoir.operators.ranking import top_n_per_key


def draw_per_group(
    df: DataFrame, key: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group, uniformly and without replacement.

    Adds a 1-based ``draw_no`` and ``group_size``. Rows with a null group key are dropped.
    """
    non_null = df.where(F.col(key).isNotNull())
    sort_key = random_bits(id_col, seed, "draw_per_group")
    sampled = top_n_per_key(non_null, [key], [sort_key, id_col], size, rank="draw_no")
    return sampled.join(
        non_null.groupBy(key).agg(F.count("*").alias("group_size")), key
    )


def thin(
    df: DataFrame, stratum_col: str, rates: Mapping[str, float], id_col: str, seed: int
) -> DataFrame:
    """Sample each stratum at its given rate. Duplicate rows are kept or dropped together."""
    rate = F.coalesce(
        *(F.when(F.col(stratum_col) == name, rate) for name, rate in rates.items())
    )
    return df.where(random_fraction(F.struct(stratum_col, id_col), seed, "thin") < rate)


def assign_weighted_label(
    df: DataFrame, weights: Mapping[str, float], id_col: str, seed: int
) -> DataFrame:
    """Add a random ``label`` to each row, with probability proportional to its weight."""
    bounds = list(accumulate(weights.values()))
    fraction = random_fraction(id_col, seed, "draw_label")
    labels = (
        F.when(fraction < bound / bounds[-1], name)
        for name, bound in zip(weights, bounds)
    )
    return df.withColumn("label", F.coalesce(*labels))


def assign_random_choice(
    df: DataFrame, id_col: str, choices: DataFrame, choice_id_col: str, seed: int
) -> DataFrame:
    """Join each row to a uniformly sampled row of ``choices``, or to nulls if it is empty.

    The choices are numbered consecutively, so sampling is an evenly distributed equi-join.
    """
    indexed_choices = with_row_number(choices, [choice_id_col], "_slot", start=0)
    index = F.pmod(
        random_bits(id_col, seed, "draw_from_table"), F.lit(max(choices.count(), 1))
    )
    return (
        df.withColumn("_slot", index)
        .join(indexed_choices, "_slot", "left")
        .drop("_slot")
    )
