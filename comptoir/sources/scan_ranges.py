"""Range partitioning for parallel JDBC scans.

Each connection reads a range of an integer column, so the query can use an index on that column.
Ranges have similar row counts even on skewed data: the database is queried for each range's count
and actual bounds, and the largest range is bisected until none is too large. Hot keys, including
null, with too many rows for one connection are split further by a row hash.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

HALVINGS_PER_CONNECTION = 4
HASH_PRIME = 1009


class Range(NamedTuple):
    """The row count and the minimum and maximum values of a key range."""

    rows: int
    low: int | None
    high: int | None


def row_hash(exprs: Sequence[str]) -> str:
    """Build a small, portable SQL hash of numeric expressions. Nulls are treated as zero."""
    terms = (
        f"COALESCE(ABS(MOD({expr}, {HASH_PRIME})), 0) * {pow(389, position, HASH_PRIME)}"
        for position, expr in enumerate(exprs, start=1)
    )
    return f"MOD({' + '.join(['0', *terms])}, {HASH_PRIME})"


def split_condition(condition: str, num_buckets: int, hash_expr: str) -> list[str]:
    """Split a SQL condition into disjoint conditions by ``hash_expr`` modulo ``num_buckets``."""
    if num_buckets <= 1:
        return [condition]
    return [
        f"({condition}) AND MOD({hash_expr}, {num_buckets}) = {i}"
        for i in range(num_buckets)
    ]


def _bisect_ranges(
    column: str,
    full_range: Range,
    target_size: int,
    max_splits: int,
    query_stats: Callable[[str], Range],
) -> list[Range]:
    ranges = [full_range] if full_range.rows else []
    for _ in range(max_splits):
        largest = max((r for r in ranges if r.low < r.high), default=None)
        if largest is None or 2 * largest.rows <= target_size:
            break
        ranges.remove(largest)
        midpoint = (largest.low + largest.high) // 2
        halves = (largest.low, midpoint), (midpoint + 1, largest.high)
        subranges = (
            query_stats(f"{column} BETWEEN {low} AND {high}") for low, high in halves
        )
        ranges += [r for r in subranges if r.rows]
    return sorted(ranges, key=lambda r: r.low)


def range_conditions(
    column: str,
    row_count: int,
    connections: int,
    query_stats: Callable[[str], Range],
    hash_expr: str,
) -> list[str]:
    """Return at most ``connections`` SQL conditions; every possible row matches exactly one."""
    target_size = math.ceil(row_count / connections)
    full_range = query_stats(f"{column} IS NOT NULL")
    ranges = _bisect_ranges(
        column,
        full_range,
        target_size,
        HALVINGS_PER_CONNECTION * connections,
        query_stats,
    )

    groups = []
    lower_condition = f"{column} IS NOT NULL"
    group_size = 0
    for key_range in ranges:
        if group_size and group_size + key_range.rows / 2 > target_size:
            groups.append(
                (f"{lower_condition} AND {column} < {key_range.low}", group_size)
            )
            lower_condition = f"{column} >= {key_range.low}"
            group_size = 0
        group_size += key_range.rows
    groups += [
        (lower_condition, group_size),
        (f"{column} IS NULL", row_count - full_range.rows),
    ]

    partitions = []
    for group_condition, size in groups:
        conditions = split_condition(
            group_condition, round(size / target_size), hash_expr
        )
        partitions += [(size / len(conditions), condition) for condition in conditions]
    while len(partitions) > connections:
        (size, left), (other_size, right), *partitions = sorted(partitions)
        partitions.append((size + other_size, f"({left}) OR ({right})"))
    return [condition for _, condition in partitions]
