"""Column profiling for whole tables. All columns of a table are profiled in the same scan."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    expr,
    lit,
    nanvl,
    posexplode,
    struct,
    when,
)

from holdfast.functions.dates import MICROS_PER_SECOND, timestamp_literal
from holdfast.functions.numbers import integer_divide
from holdfast.operators.distributions import (
    QUARTILES,
    describe,
    stack_measures,
    value_counts,
)
from holdfast.operators.frames import literal_frame, make_struct, union_labelled
from holdfast.operators.ordered import running_total
from holdfast.runtime import materialize

PROFILE_KEYS = ["table_name", "column_name"]
MEASURE_TYPES = ("int", "double")
CATEGORY_TYPES = ("string", "boolean", "date")
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    count_dfs = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled("table_name", count_dfs)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, non-null count and null count.

    NaN counts as null; empty strings do not.
    """

    def profile_table(df: DataFrame) -> DataFrame:
        non_null_counts = [
            F.count(nanvl(name, lit(None)) if data_type == "double" else name)
            for name, data_type in df.dtypes
        ]
        data_types = [data_type.removesuffix("_ntz") for _, data_type in df.dtypes]
        position = col("position")
        return (
            df.agg(
                F.count("*").alias("row_count"), array(*non_null_counts).alias("filled")
            )
            .select(
                "row_count", posexplode("filled").alias("position", "non_null_count")
            )
            .select(
                lit(df.columns)[position].alias("column_name"),
                lit(data_types)[position].alias("data_type"),
                "row_count",
                "non_null_count",
                (col("row_count") - col("non_null_count")).alias("null_count"),
            )
        )

    return union_labelled(
        "table_name", {name: profile_table(df) for name, df in tables.items()}
    )


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each int or double column.

    Only finite values are included. Bigint columns are treated as IDs and skipped.
    """
    cols_by_table = _columns_of_type(tables, MEASURE_TYPES)
    unpivoted_dfs = {
        table: stack_measures(tables[table], {name: col(name) for name in cols})
        for table, cols in cols_by_table.items()
    }
    values_df = union_labelled("table_name", unpivoted_dfs).withColumnRenamed(
        "measure", "column_name"
    )
    stats_df = describe(value_counts(values_df, "value", PROFILE_KEYS), PROFILE_KEYS)
    return _add_empty_column_profiles(stats_df, cols_by_table).fillna(0, ["n"])


def profile_categorical_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, distinct count and mode of each string, boolean or date column.

    Ties for the mode resolve to the smallest value in string order.
    """

    def count_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
        # Aggregate in the native types so that only distinct values are cast to string.
        grouped_df = df.groupingSets([[name] for name in cols], *cols).count()
        strings_df = grouped_df.select(
            "count", *[col(name).cast("string") for name in cols]
        )
        return strings_df.unpivot("count", cols, "column_name", "value").dropna(
            subset="value"
        )

    cols_by_table = _columns_of_type(tables, CATEGORY_TYPES)
    counts_df = union_labelled(
        "table_name",
        {
            table: count_frequencies(tables[table], cols)
            for table, cols in cols_by_table.items()
        },
    )
    stats_df = counts_df.groupBy(PROFILE_KEYS).agg(
        F.sum("count").alias("n"),
        F.count("*").alias("distinct_count"),
        F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return _add_empty_column_profiles(stats_df, cols_by_table).fillna(
        0, ["n", "distinct_count", "top_count"]
    )


def profile_timestamp_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of each timestamp column, rounded down.

    Nearly all timestamps are distinct, so sorting them would shuffle the whole column. Instead one
    scan counts them per hour, and a second keeps only the few hours that contain a quartile.
    """
    cols_by_table = _columns_of_type(tables, ["timestamp_ntz"])
    origin = timestamp_literal(date.min)
    unpivoted_dfs = {
        t: tables[t].unpivot([], cols, "column_name", "at")
        for t, cols in cols_by_table.items()
    }
    value, count, n, running_count = map(col, ("value", "count", "n", "through"))
    micros = ((col("at") - origin).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )
    micros_df = (
        union_labelled("table_name", unpivoted_dfs)
        .dropna(subset="at")
        .select(*PROFILE_KEYS, micros.alias("value"))
        .withColumn("hour", integer_divide(value, MICROS_PER_HOUR))
    )
    hourly_df = materialize(
        micros_df.groupBy(*PROFILE_KEYS, "hour").agg(
            F.count("*").alias("count"),
            F.sum(value.cast("decimal(28,0)")).alias("sum"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
    )
    totals_df = hourly_df.groupBy(PROFILE_KEYS).agg(
        F.sum(count).alias("n"),
        integer_divide(F.sum("sum"), F.sum(count)).alias("mean"),
        F.min("least").alias("min_value"),
        F.max("most").alias("max_value"),
    )

    # Scale positions by 4 so that only integer arithmetic is needed.
    scaled_positions = {name: (n - 1) * int(4 * p) for name, p in QUARTILES.items()}

    def contains_position(position: Column) -> Column:
        return integer_divide(position, 4).between(
            running_count - count, running_count - 1
        )

    def quartile(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_position(position + offset), value))
            for offset in (0, 3)
        )
        return lower + integer_divide((upper - lower) * (position % 4), 4)

    # Safe to broadcast: the totals have one row per column, and the quartile hours at most six.
    quartile_flags = array(
        *[
            contains_position(pos + offset)
            for pos in scaled_positions.values()
            for offset in (0, 3)
        ]
    )
    quartile_hours_df = (
        running_total(
            hourly_df,
            count,
            "through",
            order_by=["hour"],
            within=PROFILE_KEYS,
            rescan=True,
        )
        .join(broadcast(totals_df), PROFILE_KEYS)
        .filter(array_contains(quartile_flags, True))
        .select(*totals_df.columns, "hour", (running_count - count).alias("before"))
    )
    candidates_df = micros_df.join(
        broadcast(quartile_hours_df), [*PROFILE_KEYS, "hour"]
    )
    candidates_df = value_counts(candidates_df, "value", quartile_hours_df.columns)
    hour_keys = [*PROFILE_KEYS, "hour"]
    stats_df = (
        running_total(
            candidates_df,
            count,
            "through",
            order_by=["value"],
            within=hour_keys,
            rescan=True,
        )
        .withColumn("through", running_count + col("before"))
        .groupBy(totals_df.columns)
        .agg(*[quartile(pos).alias(name) for name, pos in scaled_positions.items()])
    )
    microsecond = expr("INTERVAL '0.000001' SECOND")
    stat_cols = ("mean", "min_value", *QUARTILES, "max_value")
    profile_df = stats_df.select(
        *PROFILE_KEYS, n, *[(origin + microsecond * col(c)).alias(c) for c in stat_cols]
    )
    return _add_empty_column_profiles(profile_df, cols_by_table).fillna(0, ["n"])


def _columns_of_type(
    tables: Mapping[str, DataFrame], data_types: Collection[str]
) -> dict[str, list[str]]:
    cols_by_table = {
        table: [name for name, data_type in df.dtypes if data_type in data_types]
        for table, df in tables.items()
    }
    return {table: cols for table, cols in cols_by_table.items() if cols}


def _add_empty_column_profiles(
    profile_df: DataFrame, cols_by_table: Mapping[str, list[str]]
) -> DataFrame:
    """Add a row of nulls for each column that had no values to profile."""
    column_keys = [
        make_struct(table_name=table, column_name=name)
        for table, cols in cols_by_table.items()
        for name in cols
    ]
    # Safe to broadcast: the profile has at most one row per column.
    return literal_frame(profile_df.sparkSession, column_keys).join(
        broadcast(profile_df), PROFILE_KEYS, "left"
    )
