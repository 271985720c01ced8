"""Exact quantiles, box plot statistics, histograms and density curves.

Spark's exact `percentile` collects a group's distinct values in one task. These operators use
value counts instead, which support map-side aggregation and are ranked in parallel range slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import clamp, finite_or_null, total
from holdfast.operators.joins import lookup
from holdfast.operators.ordered import running_total
from holdfast.runtime import fits_broadcast, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Values are averaged in cells 1/128 of a bandwidth wide, and kernels are truncated at ten
# bandwidths. The combined approximation error is less than 0.05% of the peak density.
CELLS_PER_BANDWIDTH = 128
KERNEL_CUTOFF_BANDWIDTHS = 10


def stack_measures(
    df: DataFrame, measures: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into (`measure`, `value`) rows, keeping finite, non-null values."""
    wide_df = df.select(
        *id_cols,
        *[value.cast("double").alias(name) for name, value in measures.items()],
    )
    long_df = wide_df.unpivot(list(id_cols), list(measures), "measure", "value")
    return long_df.filter(finite_or_null("value").isNotNull())


def value_counts(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value per group and materialize the result for reuse."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return materialize(
        non_null_df.groupBy(*group_by, col(value_col).alias("value")).count()
    )


def describe(
    counts_df: DataFrame,
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute n, mean, sample stddev, min, max and exact quantiles per group of `value_counts`.

    Quantile p is the value at position p * (n - 1) in sorted order, interpolated linearly.
    Groups with a null in `group_by` are excluded.
    """
    value = col("value").cast("double")
    count = col("count")
    n = col("n")
    totals = struct(
        F.sum(count).alias("n"),
        try_divide(F.sum(value * count), F.sum(count)).alias("mean"),
    ).alias("_totals")
    ranked_df = running_total(
        counts_df, count, "_through", order_by=["value"], within=group_by, rescan=True
    )
    if group_by:
        ranked_df = _with_summaries(
            ranked_df, counts_df.groupBy(*group_by).agg(totals), group_by, counts_df
        )
    else:
        ranked_df = ranked_df.withColumn("_totals", counts_df.agg(totals).scalar())

    def value_at(position: Column) -> Column:
        running_count = col("_through")
        return F.max(
            when(
                (running_count - count <= position) & (position < running_count), value
            )
        )

    def quantile(p: float) -> Column:
        position = (n - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    sum_of_squares = when(
        F.min(value) < F.max(value), F.sum(count * (value - col("mean")) ** 2)
    )
    return (
        ranked_df.select("*", "_totals.*")
        .groupBy(*group_by)
        .agg(
            total(count).alias("n"),
            F.max("mean").alias("mean"),
            sqrt(try_divide(sum_of_squares.otherwise(0.0), F.max(n) - 1)).alias(
                "stddev"
            ),
            F.min(value).alias("min_value"),
            *[quantile(p).alias(name) for name, p in quantiles.items()],
            F.max(value).alias("max_value"),
        )
    )


def _with_summaries(
    df: DataFrame, summary_df: DataFrame, group_by: Sequence[str], counts_df: DataFrame
) -> DataFrame:
    """Join per-group summaries, materializing them for a size estimate if `counts_df` is large."""
    if fits_broadcast(counts_df):
        return df.join(broadcast(summary_df), list(group_by))
    materialized_df = materialize(summary_df)
    return lookup(
        df,
        materialized_df,
        on=group_by,
        spread_by="value",
        how="inner",
        sample_from=counts_df,
    )


def median_split(df: DataFrame, value_col: str, median: str, side: str) -> DataFrame:
    """Add a column's exact `median` and a `side` label: high above the median, otherwise low."""
    median_df = describe(value_counts(df, value_col), quantiles={median: 0.5}).select(
        median
    )
    is_high = col(value_col) > col(median)
    return df.withColumn(median, median_df.scalar()).withColumn(
        side, when(is_high, "high").when(~is_high, "low")
    )


def box_statistics(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute quartiles, Tukey whiskers and the outlier count per group of `value_counts`."""
    quartiles_df = describe(counts_df, [group_col]).select(group_col, "n", *QUARTILES)
    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        _with_summaries(counts_df, quartiles_df, [group_col], counts_df)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            total(when(~is_inlier, col("count"))).alias("outlier_count"),
        )
    )


def histogram(measures_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram per measure from `stack_measures`, including empty bins.

    The last bin includes the maximum. A constant measure's range is padded by 0.5 on each side.
    """
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    # One row per measure.
    ranges_df = measures_df.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = least(
        floor(try_divide((col("value") - low) * num_bins, span)), lit(num_bins - 1)
    )
    bin_counts_df = (
        measures_df.join(broadcast(ranges_df), "measure")
        .groupBy("measure", "low", "high", bin_index.cast("int").alias("bin_no"))
        .count()
        .groupBy("measure", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("filled"))
    )
    bin_no = col("bin_no")
    return bin_counts_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        "measure",
        "bin_no",
        (low + bin_no * span / num_bins).alias("bin_start"),
        (low + (bin_no + 1) * span / num_bins).alias("bin_end"),
        coalesce(col("filled")[bin_no], lit(0)).alias("value_count"),
    )


def density_curve(measures_df: DataFrame, num_points: int) -> DataFrame:
    """Compute a Gaussian KDE on an even grid over the range of each measure from `stack_measures`.

    The bandwidth follows Scott's rule. Measures with fewer than two distinct values are excluded.
    """
    # One row per measure.
    kde_params_df = (
        measures_df.groupBy("measure")
        .agg(
            F.count("*").alias("n"),
            (stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter((col("low") < col("high")) & (col("bandwidth") > 0))
    )
    low = col("low")
    span = col("high") - col("low")
    bandwidth = col("bandwidth")
    cell_index = floor((col("value") - low) / bandwidth * CELLS_PER_BANDWIDTH)
    cells_df = (
        measures_df.join(broadcast(kde_params_df), "measure")
        .groupBy(*kde_params_df.columns, cell_index.alias("cell"))
        .agg(avg("value").alias("centre"), F.count("*").alias("weight"))
    )

    def grid_index(offset_bandwidths: int) -> Column:
        position = (
            (col("centre") + offset_bandwidths * bandwidth - low)
            / span
            * (num_points - 1)
        )
        return clamp(rint(position), 0, num_points - 1).cast("int")

    # Explode each cell only to grid points within the cutoff. Cell 0 covers all, so none is missing.
    last_point = when(col("cell") == 0, num_points - 1).otherwise(
        grid_index(KERNEL_CUTOFF_BANDWIDTHS)
    )
    x = low + col("point_no") * span / (num_points - 1)
    z = (x - col("centre")) / bandwidth
    kernel_sum = F.sum(col("weight") * exp(-z * z / 2))
    return (
        cells_df.withColumn(
            "point_no",
            explode(sequence(grid_index(-KERNEL_CUTOFF_BANDWIDTHS), last_point)),
        )
        .groupBy(*kde_params_df.columns, "point_no")
        .agg(
            (kernel_sum / (col("n") * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
        .select("measure", "point_no", x.alias("x"), "n", "bandwidth", "density")
    )
