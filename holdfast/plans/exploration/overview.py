"""Source table overview: row counts, column profiles and deterministic samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from holdfast.operators import profile
from holdfast.operators.frames import union_labelled
from holdfast.operators.joins import lookup
from holdfast.operators.ordered import take_smallest_by_key
from holdfast.operators.sampling import hash_sample, sample_digest
from holdfast.runtime import (
    run_concurrently,
    fits_broadcast,
    materialize,
    new_scratch_folder,
)
from holdfast.schemas import SOURCE_TABLES
from holdfast.sources import Sources, Table

PROFILED_TABLES = (
    "users",
    "daily_activity",
    "churn_labels",
    "notifications",
    "sessions",
    "courses",
    "user_courses",
)

# Maps each table with per-user rows to its row count column in the sample summary.
USER_ROW_COUNT_COLUMNS = {
    "user_courses": "enrolment_rows",
    "daily_activity": "activity_rows",
    "sessions": "session_rows",
    "notifications": "notification_rows",
    "churn_labels": "label_rows",
}


def _read_profiled_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    sources = Sources(spark, data_dir)
    return {name: sources[name] for name in PROFILED_TABLES}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each profiled table."""
    return profile.row_counts(_read_profiled_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and null values in every column."""
    return profile.profile_nulls(_read_profiled_tables(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns: count, mean, spread, min, max and exact quartiles."""
    return profile.profile_numeric_columns(_read_profiled_tables(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string, boolean and date columns: distinct count and most frequent value."""
    return profile.profile_categorical_columns(_read_profiled_tables(spark, data_dir))


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile timestamp columns: count, mean, min, max and exact quartiles."""
    return profile.profile_timestamp_columns(_read_profiled_tables(spark, data_dir))


def session_preview(
    spark: SparkSession, data_dir: str, rows: int = 10_000
) -> DataFrame:
    """Return the sessions with the smallest IDs as a deterministic preview."""
    return take_smallest_by_key(
        Sources(spark, data_dir)["sessions"], "session_id", rows
    )


def user_sample_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Sample users deterministically, write all their rows, and return per-user row counts."""
    sources = Sources(spark, data_dir)
    output = output or new_scratch_folder(spark, "sample")
    sample_with_digest = materialize(
        hash_sample(sources["users"], "user_id", one_in, seed)
    )
    sample = sample_with_digest.drop("digest")
    # If the sample is too large to broadcast, prefilter by digest to shuffle only sampled rows.
    max_digest = (
        None
        if fits_broadcast(sample)
        else sample_with_digest.agg(F.max("digest")).first()[0]
    )

    def extract_table(name: str) -> DataFrame:
        spec, df = SOURCE_TABLES[name], sources[name]
        if max_digest:
            df = df.filter(sample_digest("user_id", seed) <= max_digest)
        table = Table.of(spark, output, spec)
        table.replace(
            lookup(df, sample, on="user_id", spread_by=spec.key, how="left_semi")
        )
        return table.read().select("user_id")

    _, *extracts = run_concurrently(
        spark,
        [partial(extract_table, name) for name in ("users", *USER_ROW_COUNT_COLUMNS)],
    )
    counts = (
        union_labelled(
            "counted_as", dict(zip(USER_ROW_COUNT_COLUMNS.values(), extracts))
        )
        .groupBy("user_id")
        .agg(
            *[
                count_if(col("counted_as") == name).alias(name)
                for name in USER_ROW_COUNT_COLUMNS.values()
            ]
        )
    )
    return sample.join(counts, "user_id", "left").fillna(0)
