"""Idempotent merge steps for each dimension. Rerunning with the same source writes nothing.

A dimension's current rows are partitioned by their original surrogate key, and a merge rewrites
only the partitions with changed rows. Closed versions are appended to separate partitions and are
never modified.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    dayofmonth,
    dayofweek,
    floor,
    format_string,
    ifnull,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
)

from holdfast.functions.dates import date_id, is_weekend, timestamp_literal
from holdfast.functions.text import row_hash, upper
from holdfast.operators.constraints import require_unique
from holdfast.operators.frames import calendar_days
from holdfast.operators.keys import assign_keys
from holdfast.operators.merge import (
    as_current_version,
    find_changed_rows,
    merge_scd2,
    merge_scd1,
)
from holdfast.operators.spellings import find_new_categories
from holdfast.plans.warehouse.star import (
    DIM_COURSE,
    DIM_DATE,
    DIM_DEVICE,
    DIM_LANGUAGE,
    DIM_NOTIFICATION_TYPE,
    DIM_USER,
    Warehouse,
)
from holdfast.runtime import materialize, input_fits_one_task, coalesce_if_small
from holdfast.schemas import LANGUAGES, STRING, USERS, TableSpec
from holdfast.sources.table_group import PART_COL, TIER_COL, GroupedTable

CALENDAR_RANGE = (date(2020, 1, 1), date(2030, 12, 31))

# Source sentinels for missing strings and numbers. Change detection treats them as equal to null.
MISSING_TEXT = ""
MISSING_NUMBER = -9999

# Default for a missing signup date in the SCD Type 1 user dimension.
UNKNOWN_SIGNUP = date(2024, 1, 1)


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row of calendar attributes per day. `day_of_week` is 1 for Sunday."""
    date_col = "full_date"
    return calendar_days(spark, start_date, end_date, date_col).select(
        date_id(date_col).alias("date_id"),
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
        dayofweek(date_col).alias("day_of_week"),
        is_weekend(date_col).alias("is_weekend"),
    )


def fill_calendar(warehouse: Warehouse) -> None:
    """Populate the date dimension if it is empty."""
    table = warehouse[DIM_DATE]
    if not table.exists():
        table.append(build_date_dimension(warehouse.spark, *CALENDAR_RANGE))


def merge_languages(
    warehouse: Warehouse, languages: DataFrame, only_changed: bool = True
) -> None:
    """Upsert languages. With `only_changed`, ignore changes between null and a sentinel value."""

    def normalise_attributes(row: Column) -> Column:
        return struct(
            *[
                coalesce(
                    row[f.name],
                    lit(MISSING_TEXT if f.type == STRING else MISSING_NUMBER),
                )
                for f in LANGUAGES.fields[1:]
            ]
        )

    _merge_dimension(
        warehouse,
        DIM_LANGUAGE,
        languages,
        normalise_attributes if only_changed else lambda row: row,
    )


def merge_courses(warehouse: Warehouse, courses: DataFrame) -> None:
    """Upsert courses with target and base language surrogate keys (null for unknown languages)."""
    languages = warehouse[DIM_LANGUAGE].read()
    for role in ("target", "base"):
        courses = courses.join(
            language_keys_for_role(languages, role), f"{role}_language_id", "left"
        )
    _merge_dimension(warehouse, DIM_COURSE, courses)


def language_keys_for_role(languages: DataFrame, role: str) -> DataFrame:
    """Select the language id and surrogate key, prefixed with `role` (`target` or `base`)."""
    key_columns = ("language_id", "language_sk")
    return languages.select([col(name).alias(f"{role}_{name}") for name in key_columns])


def merge_devices(warehouse: Warehouse, users: DataFrame, run_at: datetime) -> None:
    """Upper-case the users' device types and insert any new ones."""
    devices = users.select(upper("device_type").alias("device_type"))
    _insert_new_values(warehouse, DIM_DEVICE, devices, run_at)


def merge_notification_types(
    warehouse: Warehouse,
    notifications: DataFrame,
    run_at: datetime,
    merge_spellings: bool = False,
) -> None:
    """Insert new notification types, preserving their exact spelling.

    With `merge_spellings`, matching ignores case and trailing spaces. Each type then permanently
    takes its most frequent spelling from the run in which it first appears.
    """
    types = notifications.select("notification_type")
    _insert_new_values(warehouse, DIM_NOTIFICATION_TYPE, types, run_at, merge_spellings)


def merge_user_history(
    warehouse: Warehouse, users: DataFrame, run_at: datetime
) -> None:
    """Merge users as SCD Type 2: insert new and changed versions and close those they replace.

    Nothing is committed unless every user has exactly one current version.
    """
    versions = as_current_version(_with_record_hash(users), run_at)
    _merge_dimension(warehouse, DIM_USER, versions, _record_hash, versioned_at=run_at)


def overwrite_users(
    warehouse: Warehouse,
    users: DataFrame,
    run_at: datetime,
    unknown_signup: date = UNKNOWN_SIGNUP,
) -> None:
    """Merge users as SCD Type 1: one row and surrogate key per user, overwritten on change."""
    # Hash the source profile first so that a defaulted signup date is not detected as a change.
    users_with_defaults = _with_record_hash(users).withColumn(
        "signup_date", ifnull("signup_date", lit(unknown_signup))
    )
    _merge_dimension(
        warehouse,
        DIM_USER,
        as_current_version(users_with_defaults, run_at),
        _record_hash,
    )


def _with_record_hash(users: DataFrame) -> DataFrame:
    return users.select(*USERS.columns, row_hash(USERS.fields).alias("record_hash"))


def _record_hash(row: Column) -> Column:
    return row["record_hash"]


def _part_for_key(surrogate_key: str) -> Column:
    """Return the partition for a new row. Partition count and size both grow with the dimension.

    A thousand rows produce 6 partitions, and a billion produce 500 of up to six million rows each.
    """
    return format_string("%06d", floor(cbrt(surrogate_key) / 2))


def _merge_dimension(
    warehouse: Warehouse,
    spec: TableSpec,
    source: DataFrame,
    compare_by: Callable[[Column], Column] = lambda row: row,
    versioned_at: datetime | None = None,
) -> None:
    """Upsert new and changed rows as SCD Type 1, or as SCD Type 2 if `versioned_at` is set."""
    surrogate_key, natural_key, *attributes = spec.columns
    table = warehouse[spec]
    is_current = col("is_current") if "is_current" in attributes else lit(True)
    current = table.placed().filter(is_current).drop(TIER_COL)
    source = source.selectExpr(natural_key, *attributes)
    changes, affected_partitions = (
        find_changed_rows(
            current, source, natural_key, surrogate_key, compare_by, [PART_COL]
        ),
        set(),
    )
    if table.exists():
        changes = materialize(changes)
        affected_partitions = {
            row[0]
            for row in coalesce_if_small(changes).select(PART_COL).distinct().collect()
        }
        if not affected_partitions:
            return
    if None in affected_partitions:
        affected_partitions.add(_last_part(table))

    needs_key = lit(True) if versioned_at else col(surrogate_key).isNull()
    keyed_rows = assign_keys(
        changes.filter(needs_key), current, surrogate_key, order_by=[natural_key]
    )
    incoming = keyed_rows.unionByName(changes.filter(~needs_key)).withColumns(
        {
            PART_COL: coalesce(PART_COL, _part_for_key(surrogate_key)),
            "is_change": lit(True),
        }
    )
    existing = current.filter(col(PART_COL).isin(*affected_partitions)).withColumn(
        "is_change", lit(False)
    )

    # One shuffle by partition co-locates each change with its target row and sets the file layout.
    combined = existing.unionByName(incoming)
    key_window = Window.partitionBy(PART_COL, natural_key)
    combined = (
        combined.coalesce(1)
        if input_fits_one_task(combined)
        else combined.repartition(PART_COL)
    )
    with warehouse.change() as change:
        if versioned_at:
            partition = when(is_current, col(PART_COL)).otherwise(
                f"closed-{change.new_part}"
            )
            merged = merge_scd2(combined, key_window, versioned_at).withColumn(
                PART_COL, partition
            )
        else:
            merged = merge_scd1(combined, key_window)
        require_unique(change.write(spec, merged).filter(is_current), [natural_key])


def _last_part(table: GroupedTable) -> str:
    """Return the highest-numbered partition, which may still receive new rows."""
    return max(
        partition.part for partition in table.partitions() if partition.part.isdigit()
    )


def _insert_new_values(
    warehouse: Warehouse,
    spec: TableSpec,
    values: DataFrame,
    run_at: datetime,
    merge_spellings: bool = False,
) -> None:
    """Append values that are not yet in the dimension, without rewriting existing rows."""
    surrogate_key, natural_key, _ = spec.columns
    table = warehouse[spec]
    existing = table.read()
    values = coalesce_if_small(values)
    if merge_spellings:
        new_values = find_new_categories(values, existing, natural_key)
    else:
        new_values = values.dropna().distinct().join(existing, natural_key, "left_anti")
    keyed_rows = assign_keys(
        new_values, existing, surrogate_key, order_by=[natural_key]
    )
    table.append(keyed_rows.withColumn("first_seen_at", timestamp_literal(run_at)))
