"""Global row numbers and running totals that avoid a single-partition window.

Rows are range-partitioned into slices of roughly equal size. Each slice runs its own window, and
a table with one row per slice supplies the offset from earlier slices. A row's slice depends only
on its own sort key, so a task retried after an executor is lost produces the same result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from holdfast.runtime import fits_one_task, materialize, task_count, coalesce_if_small

SLICE_COL = "_slice"
IS_BOUNDARY_COL = "_is_cut"
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 100
MAX_SAMPLES = 500_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_slices(
    df: DataFrame, order_by: Sequence[str | Column], at_least: int = 1
) -> tuple[DataFrame, int]:
    """Add a `SLICE_COL` ID, non-decreasing along `order_by`; return the DataFrame and slice count.

    Boundaries come from a bounded sample of the sort keys, which affects only slice balance, never
    results. End `order_by` with a unique column to spread a hot value across slices.
    `IS_BOUNDARY_COL` is true for at least the rows whose first sort value also occurs in another
    slice. Slices are sized for narrow rows; increase `at_least` to get more slices for wide rows.
    """
    row_count = df.count()
    target_slices = max(
        task_count(df.sparkSession, row_count), min(at_least, row_count // 4)
    )
    depth = math.ceil(math.log2(min(target_slices, MAX_SLICES)))
    num_slices = 2**depth
    sort_exprs = [col(expr) if isinstance(expr, str) else expr for expr in order_by]
    sort_key = struct(*[expr.alias(f"k{i}") for i, expr in enumerate(sort_exprs)])
    keyed_df = df.withColumns(
        {"_sort_key": sort_key, SLICE_COL: lit(0), IS_BOUNDARY_COL: lit(False)}
    )
    sample_size = min(num_slices * SAMPLES_PER_SLICE, MAX_SAMPLES)
    sampled_keys = _sample_sort_keys(keyed_df, sample_size, row_count) if depth else []
    if not sampled_keys:
        return keyed_df.drop("_sort_key"), 1

    # Binary search: each level splits every slice at its median.
    key_type = keyed_df.schema["_sort_key"].dataType.toNullable()
    keyed_df = keyed_df.withColumn("_sort_key", col("_sort_key").cast(key_type))
    for level in range(depth):
        slices_at_level = 2 ** (level + 1)
        medians = [
            sampled_keys[len(sampled_keys) * i // slices_at_level]
            for i in range(1, slices_at_level, 2)
        ]
        boundaries = from_json(
            lit(f"[{','.join(medians)}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
        )
        row_key = col("_sort_key")
        boundary = get(boundaries, SLICE_COL)
        keyed_df = keyed_df.withColumns(
            {
                SLICE_COL: col(SLICE_COL) * 2
                + when(row_key >= boundary, 1).otherwise(0),
                IS_BOUNDARY_COL: col(IS_BOUNDARY_COL)
                | row_key["k0"].eqNullSafe(boundary["k0"]),
            }
        )
    return keyed_df.drop("_sort_key"), num_slices


def _sample_sort_keys(
    keyed_df: DataFrame, sample_size: int, row_count: int
) -> list[str]:
    """Return about `sample_size` sort keys as JSON, in order, capped at twice that number."""
    sample_df = keyed_df.select("_sort_key").sample(
        fraction=min(sample_size / row_count, 1.0), seed=0
    )
    sorted_df = sample_df.limit(2 * sample_size).sortWithinPartitions("_sort_key")
    return [
        row[0]
        for row in sorted_df.select(
            to_json("_sort_key", _LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]


def running_total(
    df: DataFrame,
    value: Column | str,
    output_col: str,
    *,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    rescan: bool = False,
    min_slices: int = 1,
) -> DataFrame:
    """Add the cumulative sum of `value`, in ascending order within each group.

    A large input takes several passes, so it is materialized first. Pass `rescan` when the
    input is a plain scan, which is cheaper to read again.
    """
    single_window_sum = F.sum(value).over(cumulative_window(within, order_by))
    if not rescan and not fits_one_task(df):
        df = materialize(df)
    if fits_one_task(df):
        return coalesce_if_small(df).withColumn(output_col, single_window_sum)
    sliced_df, num_slices = with_slices(df, [*within, *order_by], at_least=min_slices)
    if num_slices == 1:
        return df.withColumn(output_col, single_window_sum)

    join_key = struct(SLICE_COL, *within).alias("_part")
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can start in an earlier slice, so this has at most MAX_SLICES rows.
    offsets_df = (
        sliced_df.groupBy(SLICE_COL, *within)
        .agg(F.sum(value).alias("_total"))
        .select(join_key, F.sum("_total").over(preceding_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    return (
        sliced_df.repartitionById(num_slices, SLICE_COL)
        .withColumn(
            output_col,
            F.sum(value).over(cumulative_window([SLICE_COL, *within], order_by)),
        )
        .join(broadcast(offsets_df), join_key == col("_part"), "left")
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop(SLICE_COL, IS_BOUNDARY_COL, "_part", "_carried")
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    *,
    order_by: Sequence[str | Column],
    rescan: bool = False,
) -> DataFrame:
    """Add 1-based row numbers in ascending order. Negate a sort expression for descending order."""
    return running_total(df, lit(1), output_col, order_by=order_by, rescan=rescan)


def rank_top_k(
    df: DataFrame, k: int, output_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the top `k` rows with their rank. Each task emits only its local top `k`."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(output_col, rank)


def take_smallest_by_key(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` rows with the smallest values of a unique `key`, optimized for a large `k`.

    A plain top-k reads every column and sends `k` rows from each task to a single task. Here a
    pass over only the key column finds an upper bound, so the scan can skip rows above it.
    """
    # The k-th smallest of any k or more keys is an upper bound; per-bucket minima give a tight one.
    bucket_minima_df = df.groupBy(pmod(xxhash64(key), 2 * k + 1)).agg(
        F.min(key).alias(key)
    )
    key_count, upper_bound = (
        bucket_minima_df.orderBy(key).limit(k).agg(count("*"), F.max(key)).first()
    )
    candidates_df = df.filter(col(key) <= upper_bound) if key_count == k else df
    return candidates_df.orderBy(key).limit(k)
