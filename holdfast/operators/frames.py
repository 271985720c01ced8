"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns become null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def make_struct(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def literal_frame(spark: SparkSession, records: Iterable[Column]) -> DataFrame:
    """Create a small DataFrame from literal structs without requiring a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`."""
    return df.selectExpr(*[f"`{name}`" for name in schema.names]).to(schema)


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range(
        0, max((end_date - start_date).days + 1, 0), numPartitions=1
    )
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col)
    )
