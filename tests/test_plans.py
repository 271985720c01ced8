"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

from holdfast.plans import engagement, exploration, retention
from tests.support import data_dir, get_physical_plan


def get_table_scans(df) -> dict[str, str]:
    """Return the plan's untruncated FileScan lines, keyed by table name."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        scan_lines = [
            line for line in get_physical_plan(df).splitlines() if "FileScan" in line
        ]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return {re.search(r"/(\w+)\.parquet", line).group(1): line for line in scan_lines}


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_scans_prune_unused_columns(spark):
    scans = get_table_scans(exploration.top_churn_countries(spark, data_dir("sf0.001")))
    assert scans["users"].endswith("ReadSchema: struct<user_id:bigint,country:string>")
    assert scans["churn_labels"].endswith(
        "ReadSchema: struct<user_id:bigint,churn_flag:boolean>"
    )


def test_dense_daily_activity_explodes_dates_after_last_shuffle(spark, large):
    plan = get_physical_plan(retention.dense_daily_activity(spark, data_dir("sf0.001")))
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_next_day_effect_shuffles_events_once(spark, large):
    effect_df = engagement.notification_next_day_effect(spark, data_dir("sf0.001"))
    assert count_shuffles(effect_df) == 2 and "Join" not in get_physical_plan(effect_df)


def test_activity_streaks_explodes_day_bitmasks_after_last_shuffle(spark, large):
    plan = get_physical_plan(retention.activity_streaks(spark, data_dir("sf0.001")))
    assert plan.index("Window") < plan.index("Generate") < plan.index("Exchange")


def test_top_churn_countries_avoids_global_sort(spark):
    plan = get_physical_plan(
        exploration.top_churn_countries(spark, data_dir("sf0.001"))
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
