"""Operators on per-key daily time series.

They work on one row per key and day, so each window partition is bounded by the number of days,
regardless of how many raw rows the key had.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    product,
    row_number,
    sequence,
    unix_date,
    when,
)

from holdfast.functions.day_masks import DAYS_PER_MASK, all_days, day_bit, slice_mask
from holdfast.functions.numbers import total
from holdfast.operators.frames import calendar_days, make_struct
from holdfast.operators.ordered import cumulative_window


def deduplicate_days(df: DataFrame, key: str, day: str, **flags: Column) -> DataFrame:
    """Return one row per key and day, with each of `flags` true if it was true on any input row.

    Days are shuffled as bit masks and exploded after repartitioning by `key`, so a window
    partitioned by `key` needs no further shuffle.
    """
    offset = pmod(unix_date(day), DAYS_PER_MASK)
    masks = [
        all_days(when(condition, day_bit(offset))).alias(name)
        for name, condition in {"_present": lit(True), **flags}.items()
    ]

    def has_day(mask_col: str) -> Column:
        return slice_mask(mask_col, col("_offset"), 1) == 1

    return (
        df.groupBy(key, date_sub(day, offset).alias("_block"))
        .agg(*masks)
        .repartition(key)
        .withColumn("_offset", explode(sequence(lit(0), lit(DAYS_PER_MASK - 1))))
        .filter(has_day("_present"))
        .withColumn(day, date_add("_block", "_offset"))
        .select(key, day, *[has_day(name).alias(name) for name in flags])
    )


def with_streaks(
    daily_df: DataFrame, key: str, day: str, is_active: Column
) -> DataFrame:
    """Add `streak`: the number of consecutive active days ending on this day, or 0 if inactive.

    A missing day breaks a streak just as an inactive day does.
    """
    prev_active_day = lag(when(is_active, col(day))).over(
        Window.partitionBy(key).orderBy(day)
    )
    is_streak_start = ~datediff(day, prev_active_day).eqNullSafe(1)
    streak_start = F.max("_run_start").over(cumulative_window([key], [day]))
    return (
        daily_df.withColumn("_run_start", when(is_streak_start, col(day)))
        .withColumn(
            "streak", when(is_active, datediff(day, streak_start) + 1).otherwise(0)
        )
        .drop("_run_start")
    )


def fill_missing_days(
    daily_df: DataFrame,
    entities: DataFrame,
    *,
    key: str,
    day: str,
    first_day: str,
    last_day: date,
    idle_values: Mapping[str, object],
) -> DataFrame:
    """Return one row per entity and day, from the entity's `first_day` through `last_day`.

    `is_reported` distinguishes input rows from filled rows, which take `idle_values`. The gap after
    each input row is exploded after the last shuffle, so filled rows are never shuffled.
    """
    start_date = col(first_day)
    end_date = lit(last_day)
    reported = daily_df.filter(col(day) <= end_date).withColumnsRenamed(
        {key: "_key", day: "_given"}
    )
    join_condition = (col("_key") == col(key)) & (col("_given") >= start_date)
    key_window = Window.partitionBy(key).orderBy("_given")
    date_ranges = (
        entities.select(key, first_day)
        .filter(start_date <= end_date)
        .join(reported, join_condition, "left")
        .withColumns(
            {
                "_from": when(row_number().over(key_window) == 1, start_date).otherwise(
                    col("_given")
                ),
                "_to": coalesce(date_sub(lead("_given").over(key_window), 1), end_date),
            }
        )
    )
    offsets = explode(sequence(lit(0), datediff("_to", "_from")))
    dense_df = date_ranges.withColumn("_offset", offsets).withColumn(
        day, date_add("_from", "_offset")
    )
    is_reported = col(day).eqNullSafe(col("_given"))
    filled_values = [
        when(is_reported, col(name)).otherwise(fill_value).alias(name)
        for name, fill_value in idle_values.items()
    ]
    return dense_df.select(key, day, is_reported.alias("is_reported"), *filled_values)


def rolling_distinct(
    daily_df: DataFrame,
    *,
    key: str,
    day: str,
    windows: Mapping[str, int],
    first: date,
    last: date,
) -> DataFrame:
    """Return the exact distinct key count in each trailing window for each day of `first..last`.

    A key adds 1 to a window's count on the day it is seen and subtracts 1 when it is next seen or
    the window expires. A running sum of these deltas avoids a distinct count per window.
    """
    max_window_days = max(windows.values())
    lookback_start = first - timedelta(days=max_window_days - 1)
    next_seen = lead(day).over(Window.partitionBy(key).orderBy(day))
    gap_counts = (
        daily_df.filter(col(day).between(lookback_start, last))
        .select(day, least(datediff(next_seen, day), lit(max_window_days)).alias("gap"))
        .groupBy(day, "gap")
        .count()
    )
    deltas = [
        make_struct(**{day: effective_date}, window=name, step=col("count") * sign)
        for name, length in windows.items()
        for effective_date, sign in (
            (col(day), 1),
            (date_add(day, least("gap", lit(length))), -1),
        )
    ]
    daily_deltas = (
        gap_counts.select(inline(array(*deltas)))
        .unionByName(
            calendar_days(daily_df.sparkSession, first, last, day),
            allowMissingColumns=True,
        )
        .groupBy(day)
        .agg(
            *[
                total(when(col("window") == name, col("step"))).alias(name)
                for name in windows
            ]
        )
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    counts = [
        F.sum(name).over(cumulative_window([], [day])).alias(name) for name in windows
    ]
    return daily_deltas.select(day, *counts).filter(col(day).between(first, last))


def kaplan_meier(
    subjects: DataFrame, group_col: str, duration_col: str, event_observed: Column
) -> DataFrame:
    """Compute `at_risk`, `ended`, `censored` and `survival` per group and whole-day duration."""
    counts = subjects.groupBy(group_col, duration_col).agg(
        count_if(event_observed).alias("ended"),
        count_if(~event_observed).alias("censored"),
    )
    at_risk = F.sum(col("ended") + col("censored")).over(
        cumulative_window([group_col], [desc(duration_col)])
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        cumulative_window([group_col], [duration_col])
    )
    return counts.withColumn("at_risk", at_risk).withColumn("survival", survival)
