"""Bitmap pre-filtering to separate rows with no match in another table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.sources.scratch import materialize_with_metrics

# Maximum bitmap size in 64-bit words, regardless of table size.
BITMAP_WORDS = 2**20
# Above this fill ratio, the filter excludes too few rows to justify a second scan.
MAX_FILL_RATIO = 0.8


def split_by_bitmap_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other_df`` and the rest.

    The keys of ``other_df`` are hashed into a bounded-size bitmap, which is broadcast. False
    positives increase with the number of keys, but there are no false negatives. If the bitmap is
    nearly full, all rows are returned as candidates and the second result is empty, with no scan.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    words = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bitmap, metrics = materialize_with_metrics(
        words, bits_set=F.sum(F.bit_count("_bits"))
    )
    if (metrics["bits_set"] or 0) > MAX_FILL_RATIO * 64 * BITMAP_WORDS:
        return df, df.where(F.lit(False))

    may_match = (word_index == bitmap["_word"]) & (
        bitmap["_bits"].bitwiseAND(mask) != 0
    )
    return tuple(
        df.join(F.broadcast(bitmap), may_match, how)
        for how in ("left_semi", "left_anti")
    )
