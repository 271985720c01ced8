"""Churn rates by gender, motivation and country, with significance tests.

These jobs use the stored labels unchanged. Users with no churn flag, or with a null value for
the attribute being analysed, are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    try_divide,
)

from holdfast.operators import inference
from holdfast.operators.frames import literal_frame, make_struct
from holdfast.operators.ordered import rank_top_k
from holdfast.operators.rates import (
    SEGMENT_KEYS,
    explode_segments,
    rate_by,
    with_bootstrap_interval,
    with_normal_interval,
)
from holdfast.sources import Sources

DEMOGRAPHIC_COLUMNS = [
    "user_id",
    "gender",
    "country",
    "learning_motivation",
    "churn_flag",
]
TOP_COUNTRIES = 15

_CHURN_COLUMN_RENAMES = {
    "n": "user_count",
    "hits": "churned_count",
    "rate": "churn_rate",
}


def labelled_users(sources: Sources) -> DataFrame:
    """Inner join users to their churn labels."""
    return sources["users"].join(sources["churn_labels"], "user_id")


def _build_churn_segments(sources: Sources, attributes: Sequence[str]) -> DataFrame:
    return explode_segments(labelled_users(sources), attributes, keep=["churn_flag"])


def churn_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled user's gender, country, motivation and churn flag."""
    return labelled_users(Sources(spark, data_dir)).select(DEMOGRAPHIC_COLUMNS)


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained users. The churned share is the overall churn rate."""

    def aggregate_for_flag(flag: bool) -> Column:
        user_count = count_if(col("churn_flag") == flag)
        return make_struct(
            churn_flag=flag,
            user_count=user_count,
            share=try_divide(user_count, count("churn_flag")),
        )

    return (
        Sources(spark, data_dir)["churn_labels"]
        .agg(array(aggregate_for_flag(False), aggregate_for_flag(True)).alias("flags"))
        .select(inline("flags"))
        .filter(col("user_count") > 0)
    )


def churn_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("gender", "learning_motivation", "country"),
) -> DataFrame:
    """Compute churn rates by gender, by motivation and by country, with 95% confidence intervals."""
    rates = rate_by(
        _build_churn_segments(Sources(spark, data_dir), attributes),
        SEGMENT_KEYS,
        "churn_flag",
    )
    return with_normal_interval(rates).withColumnsRenamed(_CHURN_COLUMN_RENAMES)


def bootstrap_churn_intervals(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("gender", "learning_motivation"),
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for churn rates by gender and by motivation."""
    rates = rate_by(
        _build_churn_segments(Sources(spark, data_dir), attributes),
        SEGMENT_KEYS,
        "churn_flag",
    )
    return (
        with_bootstrap_interval(rates)
        .drop("hits")
        .withColumnRenamed("rate", "churn_rate")
    )


def top_churn_countries(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Rank the top countries by churn rate, regardless of user count, breaking ties by name."""
    rates = rate_by(churn_demographics(spark, data_dir), ["country"], "churn_flag")
    ranked = rank_top_k(rates, k, "country_rank", [desc("rate"), "country"])
    return ranked.select(
        "country", "country_rank", *_CHURN_COLUMN_RENAMES
    ).withColumnsRenamed(_CHURN_COLUMN_RENAMES)


def users_in_top_churn_countries(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Filter labelled users to the countries with the highest churn rate."""
    # Safe to broadcast: at most k rows.
    countries = broadcast(top_churn_countries(spark, data_dir, k).select("country"))
    users = churn_demographics(spark, data_dir)
    return users.join(countries, "country", "left_semi").select(DEMOGRAPHIC_COLUMNS)


def anova_churn_by_motivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether churn rates differ across learning motivations, using one-way ANOVA."""
    users = churn_demographics(spark, data_dir)
    return inference.anova(
        users, "learning_motivation", col("churn_flag").cast("double")
    )


def gender_churn_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate gender and churn, with expected counts under independence."""
    cells = inference.contingency_table(
        _build_churn_segments(Sources(spark, data_dir), ["gender"]), "churn_flag"
    )
    return cells.drop("attribute").withColumnRenamed("segment", "gender")


def chi_square_churn(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("gender", "country", "plus_subscribed"),
) -> DataFrame:
    """Run chi-square independence tests of churn against gender, country and subscription status."""
    test_results = inference.chi_square(
        _build_churn_segments(Sources(spark, data_dir), attributes), "churn_flag"
    )
    requested_attributes = literal_frame(
        spark, [make_struct(attribute=name) for name in attributes]
    )
    return requested_attributes.join(test_results, "attribute", "left").fillna(
        0, ["n", "dof"]
    )
