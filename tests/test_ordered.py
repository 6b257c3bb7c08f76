import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comptoir.operators import ordered
from comptoir.operators.ranking import latest_per_key, mode_per_key, top_n_per_key
from comptoir.sources.tables import from_rows
from tests.builders import at
from tests.compare import rows_of, settings

SCHEMA = "key string, time timestamp_ntz, id int, value int"


def make_skewed_rows(count=1500):
    """Generate skewed rows with tied timestamps and mostly null values.

    One hot key and the null key each account for about a third of the rows.
    """
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"cold {rng.randrange(200)}"]),
            at(microseconds=rng.randrange(40)),
            row_id,
            rng.randrange(-9, 10) if rng.random() < 0.02 or row_id % 500 < 50 else None,
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("count", [0, 15, 1500])
def test_preceding_aggregates_match_sequential_reference(spark, count):
    rows = make_skewed_rows(count)
    expected, latest, totals = [], {}, Counter()
    for key, _, row_id, value in sorted(rows, key=lambda row: row[1:3]):
        expected.append((row_id, latest.get(key), totals[key]))
        if value is not None:
            latest[key] = value
            totals[key] += value

    result_df = ordered.with_preceding_aggregates(
        from_rows(spark, rows, SCHEMA),
        ["key"],
        ["time", "id"],
        latest={"latest": "value"},
        totals={"total": "value"},
    )
    assert result_df.columns == ["key", "time", "id", "value", "latest", "total"]
    assert rows_of(result_df, "id", "latest", "total") == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(40_000).withColumns({"key": F.lit(1), "time": F.lit(0)})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = ordered.with_preceding_aggregates(
            df, ["key"], ["time", "id"], latest={"previous": "id"}
        )
        partition_counts = (
            result_df.groupBy(F.spark_partition_id()).agg(F.count("previous")).collect()
        )
    assert sum(row_count for _, row_count in partition_counts) == 39_999
    assert max(row_count for _, row_count in partition_counts) < 40_000 / 3


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    rows = make_skewed_rows()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[2]))
    order_by = [F.isnull("key"), "key", -F.col("id")]
    for num_partitions in (1, 7):
        df = from_rows(spark, rows, SCHEMA).repartition(num_partitions)
        numbered_df = ordered.with_row_number(df, order_by, "number", start=11)
        assert rows_of(numbered_df, "number", "id") == list(
            enumerate((r[2] for r in sorted_rows), 11)
        )


def test_row_numbering_supports_thousands_of_range_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        numbered_df = ordered.with_row_number(
            spark.range(400_000), ["id"], "number", start=0
        )
        assert numbered_df.where("number = id").count() == 400_000


def test_as_of_join_matches_latest_state_at_or_before_each_event(spark):
    events = [*make_skewed_rows(), ("hot", None, -1, None)]
    states = [
        (key, at(microseconds=t), t) for key in ("hot", "cold 1") for t in (5, 6, 30)
    ]
    joined_df = ordered.as_of_join(
        from_rows(spark, events, SCHEMA),
        from_rows(spark, states, "key string, since timestamp_ntz, state int"),
        ["key"],
        event_time="time",
        state_time="since",
        event_id="id",
    )
    assert rows_of(joined_df, "id", "state") == sorted(
        (
            row_id,
            max(
                (s for k, t, s in states if k == key and time and t <= time),
                default=None,
            ),
        )
        for key, time, row_id, _ in events
    )


def test_medians_are_exact(spark):
    rows = [
        (key, time, n, n * n % 101 or None) for key, time, n, _ in make_skewed_rows()
    ]
    values = defaultdict(list)
    for key, _, _, value in rows:
        if value is not None:
            values[key].append(value)
    medians_df = ordered.median_per_key(
        from_rows(spark, rows, SCHEMA), ["key"], "value", "id"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in values.items()
    }


def test_quantile_boundaries_repeat_value_spanning_multiple_buckets(spark):
    counts = [
        ("tied", 1, 7),
        ("tied", 2, 3),
        ("one", 4, 1),
        *(("flat", n, 1) for n in range(101)),
    ]
    df = from_rows(spark, counts, "key string, value int, count bigint")
    assert ordered.quantile_boundaries(df, "key", "value", 5) == {
        "tied": [1, 1, 1, 2],
        "one": [4, 4, 4, 4],
        "flat": [20, 40, 60, 80],
    }


def test_latest_mode_and_top_n_per_key(spark):
    rows = [
        ("a", at(1), 1, 7),
        ("a", at(1), 2, None),
        ("a", None, 3, 5),
        (None, at(0), 4, None),
    ]
    df = from_rows(spark, rows, SCHEMA)
    assert rows_of(latest_per_key(df, ["key"], ["time", "id"])) == [rows[3], rows[1]]
    assert rows_of(mode_per_key(df, ["key"], "value")) == [("a", 5)]
    top_n_df = top_n_per_key(df, ["key"], [F.desc("id")], 2)
    assert rows_of(top_n_df, "id", "rank_no") == [(2, 2), (3, 1), (4, 1)]
