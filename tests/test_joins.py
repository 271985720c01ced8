import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from holdfast.operators.joins import asof_join, lookup
from tests.support import (
    create_df,
    get_largest_partition_share,
    get_physical_plan,
    collect_sorted_tuples,
)


def create_skewed_df(spark, num_rows=30_000):
    """Create a DataFrame where 40% of rows have key 1, 40% a null key and 20% a unique key."""
    key = when(col("id") % 5 < 2, 1).when(col("id") % 5 == 4, col("id"))
    return spark.range(num_rows).withColumn("key", key)


def names(spark):
    return spark.range(1000).select(
        col("id").alias("key"), (col("id") * 2).alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, large, how):
    skewed_df = create_skewed_df(spark, 3000)
    salted_df = lookup(skewed_df, names(spark), on="key", spread_by="id", how=how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed_df.join(names(spark), "key", how)
    )


def test_lookup_reduces_skew_from_hot_and_null_keys(spark, large):
    salted_df = lookup(create_skewed_df(spark), names(spark), on="key", spread_by="id")
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert (
        get_largest_partition_share(salted_df)
        < 0.25
        < 0.4
        < get_largest_partition_share(
            create_skewed_df(spark).join(names(spark), "key", "left")
        )
    )


def test_lookup_broadcasts_only_small_tables(spark):
    large_df = spark.range(10**9).withColumnRenamed("id", "key")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(create_skewed_df(spark), names(spark), on="key", spread_by="id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup(create_skewed_df(spark), large_df, on="key", spread_by="id")
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, any_size, forward):
    rng = random.Random(2)

    def make_events(count):
        start = datetime(2025, 3, 9, 1)
        timestamps = [
            start + timedelta(minutes=20 * n, microseconds=n % 2) for n in range(12)
        ]
        user_ids = [1, 1, 1, None, *range(2, 12)]
        return [
            (i - 20, rng.choice(user_ids), rng.choice(timestamps)) for i in range(count)
        ]

    left_rows = make_events(300)
    right_rows = make_events(60)

    def find_nearest_id(user, left_ts):
        candidates = [
            (ts, i)
            for i, right_user, ts in right_rows
            if user is not None and right_user == user
        ]
        if forward:
            return min(
                [c for c in candidates if c[0] >= left_ts], default=(None, None)
            )[1]
        return max([c for c in candidates if c[0] <= left_ts], default=(None, None))[1]

    joined_df = asof_join(
        create_df(spark, left_rows, "id bigint, user bigint, at timestamp_ntz"),
        create_df(spark, right_rows, "match bigint, user bigint, time timestamp_ntz"),
        on="user",
        left_time="at",
        right_time="time",
        spread_by="id",
        tie_break="match",
        forward=forward,
    )
    assert collect_sorted_tuples(joined_df, "id", "match") == [
        (i, find_nearest_id(user, ts)) for i, user, ts in left_rows
    ]


def test_asof_join_broadcasts_only_short_histories(spark):
    def get_join_plan(right_count: int) -> str:
        ts = timestamp_seconds("id").cast("timestamp_ntz")
        left_df = spark.range(5).withColumns({"user": col("id") % 2, "at": ts})
        right_df = spark.range(right_count).select(
            (col("id") % 2).alias("user"), ts.alias("time")
        )
        time_columns = {"left_time": "at", "right_time": "time"}
        return get_physical_plan(
            asof_join(left_df, right_df, on="user", spread_by="id", **time_columns)
        )

    assert "BroadcastHashJoin" in get_join_plan(10) and "Join" not in get_join_plan(
        1000
    )


def test_asof_join_reduces_skew_from_identical_keys_and_timestamps(spark, large):
    ts = lit("2025-01-01 10:00:00.000007").cast("timestamp_ntz")
    left_df = spark.range(8000).withColumns({"user": lit(1), "at": ts})
    right_df = create_df(
        spark, [(1, datetime(2024, 1, 1))], "user int, time timestamp_ntz"
    )
    joined_df = asof_join(
        left_df, right_df, on="user", left_time="at", right_time="time", spread_by="id"
    )
    assert joined_df.filter(col("time").isNotNull()).count() == 8000
    assert get_largest_partition_share(joined_df) < 0.7
