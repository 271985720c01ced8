"""Skew-aware joins that keep partitions balanced when the input has hot keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.bloom import FILTER_WORDS, KEYS_PER_WORD, bloom_semi_join
from holdfast.operators.ordered import (
    IS_BOUNDARY_COL,
    SLICE_COL,
    cumulative_window,
    with_slices,
)
from holdfast.runtime import fits_broadcast, coalesce_if_small

MAX_HOT_KEYS = 100
HOT_KEY_SAMPLE_FRACTION = 0.01

# Above this limit, scanning a key's broadcast rows costs more than sorting both sides by time.
MAX_BROADCAST_ROWS_PER_KEY = 32


def lookup(
    rows: DataFrame,
    *tables: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join `rows` to lookup `tables` whose join keys are unique (many-to-one).

    Spark broadcasts tables within the session's broadcast threshold. For larger tables, rows with
    hot keys (including null) are salted by the hash of `spread_by`, and only the lookup rows for
    those keys are replicated. All large tables share one shuffle of `rows`.

    Hot keys are sampled from `sample_from` if provided: a cheaper DataFrame with the same keys.
    If the batch's `row_count` is provided, tables with more rows are first Bloom-filtered to
    approximately the batch's keys, so the shuffle cost scales with the batch size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    large_tables = []
    for table in tables:
        if fits_broadcast(table):
            rows = rows.join(table, join_keys, how)
        else:
            large_tables.append(table)
    if not large_tables:
        return rows

    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_df = sample_from or rows
    is_hot_key = xxhash64(*join_keys).isin(
        _find_hot_key_hashes(batch_df, join_keys, num_salts)
    )
    salt = when(is_hot_key, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    fits_bloom_filter = (
        row_count is not None and row_count <= FILTER_WORDS * KEYS_PER_WORD
    )
    rows = rows.withColumn("_salt", salt)
    for table in large_tables:
        if fits_bloom_filter and row_count < table.count():
            table = bloom_semi_join(table, batch_df, join_keys)
        rows = rows.join(
            table.withColumn("_salt", exploded_salts), [*join_keys, "_salt"], how
        )
    return rows.drop("_salt")


def skew_aware_hash(
    rows: DataFrame, key: str, spread_by: str, num_tasks: int
) -> Column:
    """Hash rows by `key`, or by `spread_by` for hot keys that would overload a single task."""
    is_hot_key = xxhash64(key).isin(_find_hot_key_hashes(rows, [key], 4 * num_tasks))
    return when(is_hot_key, F.hash(spread_by)).otherwise(F.hash(key))


def _find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], num_salts: int
) -> list[int]:
    """Return hashes of up to `MAX_HOT_KEYS` keys that each exceed 1 / `num_salts` of a sample.

    The result affects only partition balance, not correctness.
    """
    sample_df = rows.select(xxhash64(*keys).alias("key")).sample(
        fraction=HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts_df = (
        sample_df.rollup("key").agg(count("*").alias("seen")).filter(col("seen") > 2)
    )
    total_row, *top_rows = counts_df.orderBy(desc("seen"), "key").limit(
        MAX_HOT_KEYS + 1
    ).collect() or [None]
    return [row.key for row in top_rows if row.seen * num_salts > total_row.seen]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: str,
    left_time: str,
    right_time: str,
    spread_by: str,
    tie_break: str | None = None,
    forward: bool = False,
) -> DataFrame:
    """As-of join each left row to the nearest right row with the same non-null join key.

    By default, match the latest right row at or before the left row, preferring the greatest
    `tie_break`. With `forward`, match the earliest at or after it, preferring the smallest.
    Unmatched rows get nulls. `spread_by` and `tie_break` are integer left and right row IDs.

    A small right side with few rows per key is broadcast. Otherwise both sides are unioned and
    sorted by time, which avoids generating candidate pairs. The inputs are read more than once,
    so pass plain scans or materialized DataFrames.
    """
    right_cols = [name for name in right.columns if name != on]

    def with_sort_keys(rows: DataFrame, time_col: str, id_col: str | None) -> DataFrame:
        """Add `_at` and `_tie` so the matching right row is the last to sort before the left row."""
        sort_time = col(time_col)
        sort_id = (col(id_col) if id_col else lit(0)).cast("bigint")
        if forward:
            sort_time = timestamp_literal(date.max) - sort_time
            sort_id = bitwise_not(sort_id)
        return rows.withColumns({"_at": sort_time, "_tie": sort_id})

    keyed_left_df = with_sort_keys(left, left_time, spread_by)
    valid_right_df = right.filter(col(on).isNotNull() & col(right_time).isNotNull())
    keyed_right_df = with_sort_keys(valid_right_df, right_time, tie_break).select(
        on, "_at", "_tie", struct(on, *right_cols).alias("_right")
    )
    interval_end = lead("_at").over(Window.partitionBy(on).orderBy("_at", "_tie"))
    intervals_df = keyed_right_df.select(
        col("_at").alias("_from"), interval_end.alias("_until"), "_right"
    )
    if (
        fits_broadcast(intervals_df)
        and _max_rows_per_key(valid_right_df, on) <= MAX_BROADCAST_ROWS_PER_KEY
    ):
        joined_df = _match_by_interval(keyed_left_df, intervals_df, on)
    else:
        joined_df = _match_by_forward_fill(keyed_left_df, keyed_right_df, on)
    return joined_df.select(
        *left.columns, *[col("_right")[name].alias(name) for name in right_cols]
    )


def _max_rows_per_key(rows: DataFrame, key: str) -> int:
    return (
        coalesce_if_small(rows).groupBy(key).count().agg(F.max("count")).first()[0] or 0
    )


def _match_by_interval(
    left_df: DataFrame, intervals_df: DataFrame, key: str
) -> DataFrame:
    """Range join each left row to the [`_from`, `_until`) interval of its key that contains it."""
    sort_time = col("_at")
    in_interval = (sort_time >= col("_from")) & (
        col("_until").isNull() | (sort_time < col("_until"))
    )
    return left_df.join(
        intervals_df, (col(key) == col("_right")[key]) & in_interval, "left"
    )


def _match_by_forward_fill(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Forward-fill right rows over the union of both sides, in even slices that split hot keys."""
    sort_cols = ["_at", "_is_left", "_tie"]
    timeline_df = left_df.withColumn("_is_left", lit(True)).unionByName(
        right_df.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )
    last_right = last("_right", ignorenulls=True)
    sliced_df, num_slices = with_slices(timeline_df, [key, *sort_cols])
    if num_slices == 1:
        filled_df = timeline_df.withColumn(
            "_right", last_right.over(cumulative_window([key], sort_cols))
        )
        return filled_df.filter("_is_left")

    next_carry_slice = lead(SLICE_COL, default=num_slices).over(
        Window.orderBy(SLICE_COL)
    )
    # At most one row per slice: the last right row of a boundary key from an earlier slice.
    carryover_df = (
        sliced_df.filter(col(IS_BOUNDARY_COL) & ~col("_is_left"))
        .groupBy(SLICE_COL)
        .agg(max_by("_right", struct(key, *sort_cols)).alias("_carried"))
        .withColumn("_reach", sequence(col(SLICE_COL) + 1, next_carry_slice))
        .select(
            col("_carried")[key].alias(key),
            explode("_reach").alias(SLICE_COL),
            "_carried",
        )
    )
    return (
        sliced_df.repartitionById(num_slices, SLICE_COL)
        .withColumn(
            "_right", last_right.over(cumulative_window([key, SLICE_COL], sort_cols))
        )
        .filter("_is_left")
        .join(broadcast(carryover_df), [key, SLICE_COL], "left")
        .withColumn("_right", coalesce("_right", "_carried"))
    )
