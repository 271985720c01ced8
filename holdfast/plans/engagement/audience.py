"""Active learner counts by day and by longer periods."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    trunc,
    try_divide,
    when,
)

from holdfast.functions.dates import is_weekend
from holdfast.functions.numbers import total
from holdfast.functions.text import upper
from holdfast.operators.frames import make_struct
from holdfast.operators.sequences import rolling_distinct
from holdfast.plans.retention.activity import (
    active_days,
    has_completed_lesson,
    filter_active_reports,
)
from holdfast.policy import CUTOFF_DATE, HISTORY_START
from holdfast.sources import Sources, output_table

ACTIVE_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

# Date format patterns for period names.
DAY = "yyyy-MM-dd"
MONTH = "yyyy-MM"
QUARTER = "yyyy-'Q'Q"
YEAR = "yyyy"
ALL_TIME = "'all'"

# A sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Compute exact daily, weekly and monthly active learner counts for each day."""
    in_lookback = col("activity_date") > since - timedelta(max(ACTIVE_WINDOWS.values()))
    user_days = active_days(
        Sources(spark, data_dir)["daily_activity"].filter(in_lookback), as_of
    )
    counts = rolling_distinct(
        user_days.withColumnRenamed("activity_date", "report_date"),
        key="user_id",
        day="report_date",
        windows=ACTIVE_WINDOWS,
        first=since,
        last=as_of,
    )
    return counts.withColumn("stickiness", try_divide("daily_users", "monthly_users"))


def build_daily_sketches(activity: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog `sketch` of active users per `activity_date`."""
    sketch = hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")
    return filter_active_reports(activity).groupBy("activity_date").agg(sketch)


def estimate_active_users(sketches: DataFrame, *patterns: str) -> DataFrame:
    """Merge `build_daily_sketches` output to estimate active users per period of each pattern."""
    period_names = array(
        *[date_format("activity_date", pattern) for pattern in patterns]
    )
    return (
        sketches.select(explode(period_names).alias("period_name"), "sketch")
        .groupBy("period_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users"))
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a small sketch per day, and estimate each period's active learners from those alone."""
    table = output_table(spark, output, "daily_user_sketches")
    table.replace(build_daily_sketches(Sources(spark, data_dir)["daily_activity"]))
    return estimate_active_users(table.read(), DAY, MONTH, YEAR, ALL_TIME)


def star_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up learning activity by device over months, quarters, years and all time.

    A user is counted only in their first active month of each period. This turns the distinct
    count into a sum, so the activity is shuffled once instead of once per rollup level.
    """
    sources = Sources(spark, data_dir)
    metric_cols = ["activity_rows", "weekend_rows", "active_users", "lessons", "xp"]
    user_months = (
        sources["daily_activity"]
        .groupBy("user_id", trunc("activity_date", "month").alias("month"))
        .agg(
            count("*").alias("activity_rows"),
            count_if(is_weekend("activity_date")).alias("weekend_rows"),
            least(count_if(has_completed_lesson()), lit(1)).alias("active_users"),
            total("lessons_completed").alias("lessons"),
            total("xp_gained").alias("xp"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_active_month = F.max(when(col("active_users") > 0, col("month"))).over(
        preceding_window
    )
    device_months = (
        user_months.join(sources["users"].select("user_id", "device_type"), "user_id")
        .withColumn("active_before", prev_active_month)
        .groupBy("device_type", "month", "active_before")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )

    def build_period_struct(pattern: str) -> Column:
        name = date_format("month", pattern)
        return make_struct(
            period_name=name,
            counted=name.eqNullSafe(date_format("active_before", pattern)),
        )

    devices = array(coalesce(upper("device_type"), lit("unknown")), lit("all"))
    return (
        device_months.withColumn("device", explode(devices))
        .select(
            "*",
            inline(array(*map(build_period_struct, (MONTH, QUARTER, YEAR, ALL_TIME)))),
        )
        .withColumn("active_users", when(~col("counted"), col("active_users")))
        .groupBy("period_name", "device")
        .agg(*[total(name).alias(name) for name in metric_cols])
    )
