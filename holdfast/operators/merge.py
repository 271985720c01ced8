"""Slowly changing dimension (SCD) merges and change data capture.

A merge compares the stored dimension with its source once, in `find_changed_rows`, and applies
only the detected changes. Merges never delete a row or change a surrogate key.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.bloom import bloom_semi_join
from holdfast.runtime import fits_broadcast


def find_changed_rows(
    stored_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    select_tracked: Callable[[Column], Column] = lambda row: row,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return new or changed source rows with their stored `surrogate_key` and `extra_cols`, if any.

    `select_tracked` maps a row struct to the values used for change detection. With a small source,
    such as a change feed, a large dimension is filtered to the source's keys before the shuffle.
    """
    tracked_values = select_tracked(struct(*source_df.columns))
    existing_df = stored_df.select(
        natural_key, surrogate_key, *extra_cols, tracked_values.alias("_stored")
    )
    if not fits_broadcast(existing_df) and fits_broadcast(
        source_df.select(natural_key)
    ):
        existing_df = bloom_semi_join(existing_df, source_df, [natural_key])
    is_new_or_changed = col(surrogate_key).isNull() | ~tracked_values.eqNullSafe(
        col("_stored")
    )
    return (
        source_df.join(existing_df, natural_key, "left")
        .filter(is_new_or_changed)
        .drop("_stored")
    )


def merge_scd1(df: DataFrame, key_window: WindowSpec) -> DataFrame:
    """Apply an SCD Type 1 merge: rows marked `is_change` fully overwrite the stored rows."""
    flagged_df = df.withColumn("_replaced", _is_replaced(key_window))
    return flagged_df.filter(~col("_replaced")).drop("_replaced")


def as_current_version(df: DataFrame, effective_from: datetime) -> DataFrame:
    """Add the SCD Type 2 columns that mark each row as current, starting at `effective_from`."""
    return df.withColumns(
        {
            "effective_from": timestamp_literal(effective_from),
            "effective_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
        }
    )


def merge_scd2(df: DataFrame, key_window: WindowSpec, run_at: datetime) -> DataFrame:
    """Apply an SCD Type 2 merge of current versions and `is_change` rows effective from `run_at`.

    A superseded version expires at the same timestamp, so a key's validity intervals have no gaps.
    """
    end_dated_df = df.withColumn(
        "effective_to", when(_is_replaced(key_window), timestamp_literal(run_at))
    )
    return end_dated_df.withColumn("is_current", col("effective_to").isNull())


def _is_replaced(key_window: WindowSpec) -> Column:
    return ~col("is_change") & F.max("is_change").over(key_window)


def compute_net_changes(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with an `operation` of insert, update or delete.

    The other columns hold the new values, or the old values for a delete. Values are compared
    with null-safe equality.
    """
    values = struct(*[name for name in after_df.columns if name not in keys])
    joined_df = before_df.select(*keys, values.alias("old")).join(
        after_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    old, new = col("old"), col("new")
    operation = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        joined_df.filter(~old.eqNullSafe(new))
        .select(*keys, operation.alias("operation"), coalesce(new, old).alias("row"))
        .select(*keys, "operation", "row.*")
    )


def apply_changes(
    before_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from `compute_net_changes` to a table snapshot."""
    upserts_df = changes_df.filter(col("operation") != "delete").drop("operation")
    return before_df.join(changes_df, list(keys), "left_anti").unionByName(upserts_df)
