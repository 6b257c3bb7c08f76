"""Hot key detection and salted joins for skewed data.

A *share* is the portion of a table that one task can process comfortably. A key is hot if its rows
exceed one share. Sampling only affects how the work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName
from comptoir.session import shuffle_parallelism
from comptoir.sources.scratch import materialize_with_metrics

SHARES_PER_TASK = 4
MAX_SHARES = 20_000
SAMPLE_ROWS_PER_SHARE = 20
STREAM_SALTS = 32


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Take a single-pass sample in which ``SAMPLE_ROWS_PER_SHARE`` rows represent one share.

    The sample size depends on cluster parallelism, not table size. No upfront count is needed:
    each task samples its n-th row with a probability that decays as 1 / n. These rows are used to
    estimate the row count, then downsampled to a uniform inclusion probability. A table with very
    few partitions yields a smaller sample, since it needs fewer shares.
    """
    num_shares = min(SHARES_PER_TASK * shuffle_parallelism(df.sparkSession), MAX_SHARES)
    row_number = F.monotonically_increasing_id() % 2**33 + 1
    probability = F.least(
        2 * SHARES_PER_TASK * SAMPLE_ROWS_PER_SHARE / row_number, F.lit(1.0)
    )
    sampled = df.withColumns({"_draw": F.rand(0), "_chance": probability}).where(
        "_draw < _chance"
    )
    materialized, metrics = materialize_with_metrics(
        sampled.hint("rebalance"), total=F.sum(1 / F.col("_chance"))
    )
    uniform_probability = num_shares * SAMPLE_ROWS_PER_SHARE / (metrics["total"] or 1)
    return materialized.where(F.col("_draw") < uniform_probability).drop(
        "_draw", "_chance"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size of a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash (``_key``) and number of salt buckets (``_salts``)."""
    sample = sample_for_skew(df.select(F.xxhash64(*keys).alias("_key")))
    num_salts = F.floor(F.count("*") / SAMPLE_ROWS_PER_SHARE) + 1
    # The sample is materialized, so both join sides see the same hot keys (fewer than the shares).
    return sample.groupBy("_key").agg(num_salts.alias("_salts")).where("_salts > 1")


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    *,
    spread_by: ColumnOrName,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    The dimension is broadcast if it is small enough. Otherwise the fact rows of each hot key,
    including null, are salted by ``spread_by`` into one bucket per share, and only those keys'
    dimension rows are replicated. Adaptive execution alone would not split the join when the next
    step groups by the same key. A stream cannot be sampled, so all its keys are salted.

    ``how`` is ``left`` or ``inner``. Hot key detection scans the key columns once; if ``facts`` is
    expensive to compute, pass a cheaper table with a similar key distribution as ``sample_from``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    source_df = facts if sample_from is None else sample_from
    hot_keys = (
        None if source_df.isStreaming else F.broadcast(_find_hot_keys(source_df, keys))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", F.lit(STREAM_SALTS))
        return (
            df.withColumn("_key", F.xxhash64(*keys))
            .join(hot_keys, "_key", "left")
            .drop("_key")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition id spreads exact duplicates across salts and is stable across task retries.
    salt_hash = F.xxhash64(spread_by, F.spark_partition_id())
    salted = with_salt_count(facts).withColumn("_salt", F.pmod(salt_hash, num_salts))
    replicated = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "_salts")
