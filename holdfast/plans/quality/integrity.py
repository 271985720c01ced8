"""Post-load integrity checks for the declared constraints and keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    to_json,
    when,
)

from holdfast.functions.numbers import total
from holdfast.operators.constraints import (
    count_foreign_key_usage,
    repeated_keys,
    count_violations,
)
from holdfast.operators.frames import (
    literal_frame,
    make_struct,
    union_all,
    union_labelled,
)
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize
from holdfast.schemas import APP_TABLES, FOREIGN_KEYS, ForeignKey
from holdfast.sources import Sources, output_table

# The columns expected to uniquely identify a row in each raw table.
EXPECTED_KEYS = {
    "users": ["user_id"],
    "user_snapshots": ["user_id", "snapshot_at"],
    "landing_rows": ["line_id"],
    "user_courses": ["user_id", "course_id"],
    "daily_activity": ["user_id", "activity_date"],
    "sessions": ["user_id", "session_start"],
    "notifications": ["user_id", "sent_date"],
}


def source_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each required-value, length and range constraint."""
    sources = Sources(spark, data_dir)
    counts = {
        spec.name: count_violations(sources[spec.name], spec.fields)
        for spec in APP_TABLES
    }
    return union_labelled("table_name", counts)


def foreign_key_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check referential integrity and return a summary per foreign key.

    Null foreign keys are valid. Violating rows are written to the `orphans` table.
    """
    sources = Sources(spark, data_dir)
    is_orphan = col("is_orphan")
    row_count = col("row_count")

    def get_key_usage(link: ForeignKey) -> DataFrame:
        usage = count_foreign_key_usage(
            sources[link.child.name], sources[link.parent.name], link
        )
        return usage.withColumn("link", _foreign_key_struct(link))

    # Per foreign key: one row for each orphaned value, and one for all other values combined.
    key_counts = materialize(
        union_all(map(get_key_usage, FOREIGN_KEYS))
        .groupBy("link", when(is_orphan, col("key")).alias("missing_key"))
        .agg(
            F.sum(row_count).alias("child_rows"),
            total(when(col("key").isNull(), row_count)).alias("null_rows"),
            total(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )

    def find_orphans(link: ForeignKey) -> DataFrame:
        missing_keys = key_counts.filter(
            col("link") == _foreign_key_struct(link)
        ).select("missing_key")
        child_keys = sources[link.child.name].select(
            col(link.child.key).alias("row_id"), col(link.column).alias("missing_key")
        )
        orphans = lookup(
            child_keys,
            missing_keys,
            on="missing_key",
            spread_by="row_id",
            how="left_semi",
        )
        return orphans.withColumn("link", _foreign_key_struct(link)).select(
            "link.*", "row_id", "missing_key"
        )

    output_table(spark, output, "orphans").replace(
        union_all(map(find_orphans, FOREIGN_KEYS))
    )

    all_foreign_keys = literal_frame(
        spark, [make_struct(link=_foreign_key_struct(link)) for link in FOREIGN_KEYS]
    )
    count_cols = key_counts.drop("link", "missing_key").columns
    return (
        union_all([key_counts, all_foreign_keys], fill_missing=True)
        .groupBy("link")
        .agg(*[total(name).alias(name) for name in count_cols])
        .select("link.*", *count_cols, (col("orphan_rows") == 0).alias("passed"))
    )


def _foreign_key_struct(link: ForeignKey) -> Column:
    return make_struct(
        child_table=link.child.name,
        child_column=link.column,
        parent_table=link.parent.name,
    )


def repeated_key_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find duplicate primary and natural keys and return a summary per table.

    Rows with a null in their key are not checked. Each duplicate key is written to the
    `repeated_keys` table as JSON, with its row count.
    """
    sources = Sources(spark, data_dir)
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    duplicates, checked_counts = {}, {}
    for name, key_cols in EXPECTED_KEYS.items():
        key_value = to_json(struct(*key_cols), json_options).alias("key_value")
        duplicates[name] = repeated_keys(sources[name], key_cols).select(
            key_value, "row_count"
        )
        checked_counts[name] = (
            sources[name].dropna(subset=key_cols).agg(count("*").alias("checked_rows"))
        )

    duplicates_table = output_table(spark, output, "repeated_keys")
    duplicates_table.replace(union_labelled("table_name", duplicates))
    duplicate_stats = (
        duplicates_table.read()
        .groupBy("table_name")
        .agg(
            count("*").alias("repeated_keys"),
            F.sum(col("row_count") - 1).alias("surplus_rows"),
            F.max("row_count").alias("max_rows_per_key"),
        )
    )
    default_max_rows = least("checked_rows", lit(1))
    return (
        union_labelled("table_name", checked_counts)
        .join(duplicate_stats, "table_name", "left")
        .withColumn("max_rows_per_key", coalesce("max_rows_per_key", default_max_rows))
        .fillna(0)
    )
