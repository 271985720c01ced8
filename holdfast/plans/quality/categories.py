"""Detection and normalisation of spelling variants in categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from holdfast.functions.numbers import true_fraction
from holdfast.operators.frames import union_all
from holdfast.operators.joins import lookup
from holdfast.operators.spellings import with_canonical_spellings
from holdfast.runtime import materialize
from holdfast.schemas import SOURCE_TABLES
from holdfast.sources import Sources

CATEGORY_COLUMNS = {
    "users": [
        "gender",
        "country",
        "device_type",
        "referral_source",
        "learning_motivation",
    ],
    "notifications": ["notification_type", "channel"],
    "sessions": ["skill_practiced"],
    "churn_labels": ["churn_reason_category"],
}

_SPELLING_KEYS = ["column_name", "spelling"]
_CATEGORY_KEYS = ["column_name", "representative"]


def category_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category value to its canonical spelling and compute churn per merged category.

    Spellings are merged if they differ only in case or trailing spaces. Each category counts its
    distinct user ids, including unknown ones. Its churn rate covers only users with a churn flag.
    """
    sources = Sources(spark, data_dir)
    category_values = union_all(
        sources[table].unpivot("user_id", columns, *_SPELLING_KEYS)
        for table, columns in CATEGORY_COLUMNS.items()
    )
    usage = materialize(
        category_values.dropna(subset="spelling")
        .groupBy(*_SPELLING_KEYS, "user_id")
        .count()
    )
    spelling_counts = usage.groupBy(_SPELLING_KEYS).agg(
        F.sum("count").alias("spelling_rows")
    )
    spellings = materialize(
        with_canonical_spellings(
            spelling_counts, "spelling", "spelling_rows", within=["column_name"]
        )
    )

    user_spellings = usage.dropna(subset="user_id")
    user_categories = lookup(
        user_spellings, spellings, on=_SPELLING_KEYS, spread_by="user_id", how="inner"
    )
    churn_by_category = (
        user_categories.select(*_CATEGORY_KEYS, "user_id")
        .distinct()
        .join(
            sources["churn_labels"].select("user_id", "churn_flag"), "user_id", "left"
        )
        .groupBy(_CATEGORY_KEYS)
        .agg(
            count("*").alias("category_users"),
            true_fraction("churn_flag").alias("churn_rate"),
        )
    )
    return spellings.join(churn_by_category, _CATEGORY_KEYS, "left").select(
        *_SPELLING_KEYS,
        "spelling_rows",
        "representative",
        "category_rows",
        coalesce("category_users", lit(0)).alias("category_users"),
        "churn_rate",
    )


def normalise_spellings(
    sources: Sources, table_name: str, spellings: DataFrame
) -> DataFrame:
    """Return a source table with each category value replaced by its canonical spelling.

    `spellings` is a stored result of `category_spelling_merge`. Unmapped values are unchanged.
    """
    df = source = sources[table_name]
    for column in CATEGORY_COLUMNS.get(table_name, ()):
        column_spellings = spellings.filter(col("column_name") == column)
        mapping = column_spellings.select(
            col("spelling").alias(column), "representative"
        )
        df = lookup(
            df,
            mapping,
            on=column,
            spread_by=SOURCE_TABLES[table_name].key,
            sample_from=source,
        )
        df = df.withColumn(column, coalesce("representative", column)).drop(
            "representative"
        )
    return df.select(source.columns)
