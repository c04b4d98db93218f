"""Test that skew-aware operators match standard Spark operators and spread out hot keys."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewright.operators import ordered, skew
from tests.support.compare import collect_sorted_tuples

keys = st.sampled_from(["hot", "hot", "hot", "a", "z"])
times = st.integers(0, 4)
examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key, and half of those share one time."""
    return spark.range(6_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', CAST(id % 101 AS STRING)) AS key",
        "IF(id % 4 = 0, 50, id * 37 % 100) AS time",
        "id % 7 - 3 AS value",
    )


def test_hot_key_with_tied_times_is_split_across_ranges(skewed, small_ranges):
    ranged_df = ordered.with_ranges(skewed, ["key"], ["time", "id"])
    range_numbers = [
        row[-1]
        for row in collect_sorted_tuples(ranged_df, "key", "time", "id", "range_no")
    ]
    assert range_numbers == sorted(range_numbers)
    assert max(map(range_numbers.count, set(range_numbers))) < 6_000 / 8


def test_running_sum_and_lag_match_window_functions(skewed, small_ranges):
    window = Window.partitionBy("key").orderBy("time", "id")
    result_df = ordered.with_running_sums(
        skewed, ["key"], ["time", "id"], {"total": F.col("value")}
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        skewed.withColumn("total", F.sum("value").over(window))
    )

    result_df = ordered.with_previous(skewed, ["key"], ["time", "id"], ["value"])
    lagged = F.lag("value").over(window)
    assert collect_sorted_tuples(
        result_df, "id", "previous.value"
    ) == collect_sorted_tuples(skewed, "id", lagged)


@pytest.mark.parametrize("n_rows", [None, 20_000])
def test_chained_operators_on_shared_ranges_match_window_functions(
    skewed, small_ranges, n_rows
):
    partition_by, order_by = ["key"], ["time", "id"]
    ranged_df = ordered.with_ranges(skewed, partition_by, order_by, n_rows)
    summed_df = ordered.with_running_sums(
        ranged_df, partition_by, order_by, {"total": F.col("value")}
    )
    result_df = ordered.with_running_max(
        summed_df, partition_by, order_by, {"peak": F.col("total")}
    )
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    totals_df = skewed.withColumn("total", F.sum("value").over(window))
    assert collect_sorted_tuples(result_df, "id", "peak") == collect_sorted_tuples(
        totals_df, "id", F.max("total").over(window)
    )


@examples
@given(
    events=st.lists(st.tuples(keys, times), max_size=40),
    states=st.sets(st.tuples(keys, times), max_size=8),
)
def test_as_of_join_finds_the_latest_state(spark, small_ranges, events, states):
    event_rows = [(event_id, *event) for event_id, event in enumerate(events)]
    joined_df = ordered.as_of_join(
        spark.createDataFrame(event_rows, "id int, key string, time int"),
        spark.createDataFrame(list(states), "key string, since int"),
        ["key"],
        event_time="time",
        event_id="id",
        state_time="since",
    )
    assert collect_sorted_tuples(joined_df) == [
        (
            event_id,
            key,
            time,
            max((t for k, t in states if k == key and t <= time), default=None),
        )
        for event_id, key, time in event_rows
    ]


def test_salted_lookup_matches_left_join(skewed, no_broadcasts):
    lookup_df = (
        skewed.filter("key <> '1'").groupBy("key").agg(F.max("id").alias("last"))
    )
    joined_df = skew.join_lookup(skewed, lookup_df, ["key"], ["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", "left")
    )


def test_key_counts_match_window_counts(skewed):
    df = skewed.withColumn("time", F.nullif("time", F.lit(1)))
    key_count = F.count("*").over(Window.partitionBy("key", "time"))
    expected_df = df.withColumn("n", F.when(F.isnull("time"), 1).otherwise(key_count))
    assert collect_sorted_tuples(
        skew.with_key_count(df, ["key", "time"], ["id"], "n")
    ) == collect_sorted_tuples(expected_df)


def test_skew_join_matches_inner_join(skewed):
    right_df = skewed.filter("id < 12").selectExpr("key", "id AS match")
    joined_df = skew.skew_join(skewed, right_df, ["key"], ["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(right_df, "key")
    )


@pytest.mark.parametrize("partitions", [8, 128])
def test_salt_count_scales_with_shuffle_partitions(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(20_000).withColumn("key", F.expr("IF(id < 19000, 0, id)"))
    joined_df = skew.skew_join(
        df, session.range(5).toDF("key"), ["key"], ["id"], "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 7 * 20_000 / partitions
