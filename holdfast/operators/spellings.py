"""Canonicalisation of spellings that differ only in case or trailing spaces.

The rest of the library compares text exactly. This module opts out of that using a Spark
collation. Leading spaces, other whitespace, accents and Unicode form remain significant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, struct

NORMALISING_COLLATION = "UTF8_LCASE_RTRIM"


def collated_key(text: Column | str) -> Column:
    """Return a locale-independent grouping or join key that ignores case and trailing spaces."""
    return collate(text, NORMALISING_COLLATION)


def with_canonical_spellings(
    spellings: DataFrame, text_col: str, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `representative` and `category_rows` to distinct spellings counted in `count_col`.

    A category's representative is its most frequent spelling, with ties broken by code point
    order. Only distinct spellings are compared by collation; rows can then be grouped and joined
    on the representative, which is a plain string.
    """
    keyed = spellings.withColumn("_category", collated_key(text_col))
    categories = keyed.groupBy(*within, "_category").agg(
        _most_frequent_spelling(text_col, count_col).alias("representative"),
        F.sum(count_col).alias("category_rows"),
    )
    return keyed.join(categories, [*within, "_category"]).drop("_category")


def find_new_categories(df: DataFrame, existing: DataFrame, text_col: str) -> DataFrame:
    """Return the canonical spelling of each category in `df` that has no match in `existing`."""
    spellings = df.dropna(subset=text_col).groupBy(text_col).count()
    existing_keys = existing.select(collated_key(text_col).alias("_known"))
    new_spellings = spellings.join(
        existing_keys, collated_key(text_col) == col("_known"), "left_anti"
    )
    canonical = _most_frequent_spelling(text_col, "count").alias(text_col)
    return (
        new_spellings.groupBy(collated_key(text_col).alias("_category"))
        .agg(canonical)
        .select(text_col)
    )


def map_spellings_to_keys(
    df: DataFrame, dimension: DataFrame, text_col: str, key: str
) -> DataFrame:
    """Map each distinct spelling in `df` to the smallest `key` of its category in `dimension`.

    Rows can then be joined on their exact text, so the collation is applied once per spelling.
    """
    categories = dimension.groupBy(collated_key(text_col).alias("_category")).agg(
        F.min(key).alias(key)
    )
    spellings = df.select(text_col).distinct()
    return spellings.join(
        categories, collated_key(text_col) == col("_category")
    ).select(text_col, key)


def _most_frequent_spelling(text_col: str, count_col: str) -> Column:
    return F.min(struct(-col(count_col), text_col))[text_col]
