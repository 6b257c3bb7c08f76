"""Top-N rows, latest row and mode per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies
    the limit on the map side, so a hot key shuffles only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Also supports streaming."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by smallest value.

    Counting first lets Spark spill, whereas ``mode`` holds all of a key's values in memory.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    mode = F.min_by(value_col, F.struct(-F.col("count"), value_col))
    return counts.groupBy(*keys).agg(mode.alias(value_col))
