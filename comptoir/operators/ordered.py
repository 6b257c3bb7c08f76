"""Skew-resistant operators over ordered rows.

A plain window sorts all rows of a key, or of the table, in one task.
:func:`with_preceding_aggregates` splits each hot key into consecutive ranges, runs the window
within each range, and merges in the aggregates of the preceding ranges. The other operators are
built on it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName, as_column
from comptoir.functions.amounts import zero_if_null
from comptoir.functions.json_text import LOSSLESS_JSON
from comptoir.operators.columns import with_column_barrier
from comptoir.operators.combine import union_all
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.operators.skew import SAMPLE_ROWS_PER_SHARE, sample_for_skew
from comptoir.sources.scratch import materialize


def _range_boundaries(sort_keys: DataFrame) -> tuple[list[int], Column]:
    """Sample range boundaries for hot keys, returning their key hashes and a sorted array column."""
    stride = SAMPLE_ROWS_PER_SHARE
    sample = sample_for_skew(sort_keys).agg(
        F.sort_array(F.collect_list("_place")).alias("places")
    )

    def is_boundary(sort_key: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            F.get("places", index - stride)["key"] == sort_key["key"]
        )

    boundaries = F.filter("places", is_boundary)
    boundary_keys, boundaries_json = sample.select(
        boundaries["key"], F.to_json(boundaries, LOSSLESS_JSON)
    ).first()
    # Encode the boundaries as JSON so the plan has a single literal, however many there are.
    return boundary_keys, F.from_json(
        F.lit(boundaries_json), sample.schema["places"].dataType, LOSSLESS_JSON
    )


def _with_range_id(
    df: DataFrame, is_hot: Column, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add ``_range``: the number of boundaries at or before each hot-key row, by binary search."""
    range_id = F.col("_range")
    ranged = df.withColumn("_range", F.when(is_hot, 0))
    for bit in reversed(range(boundary_count.bit_length())):
        reaches_boundary = F.get(boundaries, range_id + 2**bit - 1) <= F.col("_place")
        ranged = ranged.withColumn(
            "_range", F.when(reaches_boundary, range_id + 2**bit).otherwise(range_id)
        )
    # Without the barrier, the inlined expression would triple in size with every bit.
    return with_column_barrier(ranged, "_range", range_id)


def _preceding_window_columns(
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    latest: Mapping[str, ColumnOrName],
    totals: Mapping[str, ColumnOrName],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in latest.items()
        },
        **{
            name: zero_if_null(F.sum(value).over(window))
            for name, value in totals.items()
        },
    }


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    latest: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key.

    Each entry of ``latest`` becomes a column with the last non-null value among the preceding
    rows. Each entry of ``totals`` becomes a column with their sum, or 0 if there are none.

    ``order_by`` sorts ascending with nulls first and should be unique within a key. Empty ``keys``
    treats the whole table as one group. ``df`` is read several times, so it should be a scan or
    materialized.
    """
    latest, totals = latest or {}, totals or {}
    key_hash = F.xxhash64(F.lit(0), *keys)
    order_columns = (
        as_column(column).alias(f"order_{n}") for n, column in enumerate(order_by)
    )
    keyed = df.withColumn("_place", F.struct(key_hash.alias("key"), *order_columns))
    boundary_keys, boundaries = _range_boundaries(keyed.select("_place"))
    if not boundary_keys:
        return df.withColumns(_preceding_window_columns(keys, order_by, latest, totals))

    is_hot = key_hash.isin(set(boundary_keys))
    ranged = _with_range_id(keyed, is_hot, boundaries, len(boundary_keys))
    range_summaries = (
        ranged.where(is_hot)
        .groupBy("_range", *keys)
        .agg(
            *(
                F.max_by(value, F.when(F.isnotnull(value), F.col("_place"))).alias(name)
                for name, value in latest.items()
            ),
            *(F.sum(value).alias(name) for name, value in totals.items()),
        )
    )
    # The always-true expression avoids Spark's unpartitioned window warning when there are no keys.
    # This window has only one row per range.
    partition_by = [*keys, F.col("_range") >= 0]
    preceding_columns = _preceding_window_columns(
        partition_by, ["_range"], {n: n for n in latest}, {n: n for n in totals}
    )
    join_key = F.struct(*keys, "_range")
    carry_over = range_summaries.withColumns(preceding_columns).select(
        join_key.alias("_address"), F.struct(*preceding_columns).alias("_carried")
    )

    windowed = ranged.withColumns(
        _preceding_window_columns([*keys, "_range"], order_by, latest, totals)
    )
    # Safe to broadcast: there is one row per range, and the sample size bounds the range count.
    joined = windowed.join(
        F.broadcast(carry_over), join_key == F.col("_address"), "left"
    )
    return joined.withColumns(
        {
            **{name: F.coalesce(name, F.col("_carried")[name]) for name in latest},
            **{
                name: F.col(name) + zero_if_null(F.col("_carried")[name])
                for name in totals
            },
        }
    ).drop("_place", "_range", "_address", "_carried")


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int | Column = 1
) -> DataFrame:
    """Add consecutive row numbers across the whole table in the given order."""
    numbered = with_preceding_aggregates(df, [], order_by, totals={name: F.lit(1)})
    return numbered.withColumn(name, F.col(name) + start)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    state_time: str,
    event_id: str,
) -> DataFrame:
    """Left join each event to the latest state for its key at or before the event time.

    ``states`` must have at most one row per key and time, with no null keys or times. The tables
    are unioned and sorted, so the work is linear, unlike a range join that pairs events with
    states. Events whose key has no state skip the sort.
    """
    state_columns = [name for name in states.columns if name not in keys]
    candidates, unmatched = split_by_bitmap_filter(events, states, keys)
    timeline = union_all(
        [
            candidates.withColumn("_is_event", F.lit(True)),
            states.select(
                *keys,
                F.col(state_time).alias(event_time),
                F.lit(False).alias("_is_event"),
                F.struct(*state_columns).alias("_state"),
            ),
        ]
    )
    order_by = [event_time, "_is_event", event_id]
    matched = with_preceding_aggregates(
        materialize(timeline), keys, order_by, latest={"_latest": "_state"}
    )
    return union_all(
        [matched.where("_is_event").select(*events.columns, "_latest.*"), unmatched]
    )


def median_per_key(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values.

    Spark's ``median`` holds all values of a key in the memory of one task. Instead, a row with the
    key's count is sorted ahead of its values, so running totals give both rank and group size.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, value, row_id)
    group_sizes = values.groupBy(*keys).agg(F.count("*").alias("_values"))
    ranked = with_preceding_aggregates(
        union_all([values, group_sizes]),
        keys,
        [value, row_id],
        totals={"_size": "_values", "_rank": F.lit(1)},
    )
    offset = 2 * F.col("_rank") - F.col("_size")
    middle_rows = ranked.where(F.col(value).isNotNull() & offset.between(0, 2))
    return middle_rows.groupBy(*keys).agg(F.avg(value).alias("median"))


def quantile_boundaries(
    counts: DataFrame, key: str, value: str, num_buckets: int
) -> dict[object, list]:
    """Collect the ``num_buckets - 1`` quantile boundaries per key, for a low-cardinality key.

    ``counts`` has one row per key and value, with that value's frequency in ``count``. For n rows
    in ascending order, the k-th boundary is the value at rank ``ceil(k * n / num_buckets)``.
    """
    # Safe to broadcast: one row per key, which is smaller than the collected result.
    group_sizes = F.broadcast(counts.groupBy(key).agg(F.sum("count").alias("_size")))
    cumulative = with_preceding_aggregates(
        counts, [key], [value], totals={"_before": "count"}
    ).join(group_sizes, key)

    def contains_boundary(bucket: Column) -> Column:
        offset = bucket * F.col("_size") - F.col("_before") * num_buckets
        return (offset > 0) & (offset <= F.col("count") * num_buckets)

    boundaries = cumulative.select(
        key,
        value,
        F.explode(F.filter(F.lit(list(range(1, num_buckets))), contains_boundary)),
    )
    return dict(
        boundaries.groupBy(key).agg(F.sort_array(F.collect_list(value))).collect()
    )
