"""After executor loss, Spark reuses some task outputs and recomputes others from a new shuffle.

This is safe only if every task is deterministic and produces the same rows on retry.
"""

import pytest
from pyspark.sql.functions import col, least, lit, timestamp_seconds

from holdfast.operators.joins import asof_join, lookup
from holdfast.operators.keys import assign_keys_by_file, count_rows_per_partition
from holdfast.operators.ordered import number_rows


def numbered(events):
    return number_rows(events, "place", order_by=["user", "id"], rescan=True)


def keyed(events):
    partition_options = {
        "partition_by": "user",
        "split_by": "odd",
        "sizes": count_rows_per_partition(events, "user"),
    }
    flagged_df = events.withColumn("odd", col("id") % 2 == 1)
    return assign_keys_by_file(flagged_df, 100, "sk", row_id="id", **partition_options)


def salted(events):
    return lookup(events, events.groupBy("user").count(), on="user", spread_by="id")


def matched(events):
    right_df = events.filter("id % 50 = 0").select("user", col("at").alias("time"))
    return asof_join(
        events, right_df, on="user", left_time="at", right_time="time", spread_by="id"
    )


@pytest.mark.parametrize("operator", [numbered, keyed, salted, matched])
def test_partitions_are_recomputed_deterministically_after_shuffle_loss(
    spark, large, operator
):
    events = spark.range(2000).withColumns(
        {"user": least(col("id") % 7, lit(3)), "at": timestamp_seconds("id")}
    )
    partitions_rdd = operator(events.repartition(5)).rdd.glom()
    expected = [
        sorted(rows, key=lambda row: row.id) for rows in partitions_rdd.collect()
    ]

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert [
        sorted(rows, key=lambda row: row.id) for rows in partitions_rdd.collect()
    ] == expected
    assert sum(map(len, expected)) == 2000
