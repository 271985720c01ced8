"""Run the full exploratory analysis as one job that writes summary tables for charting."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from holdfast.functions.numbers import true_fraction
from holdfast.operators import inference
from holdfast.operators.frames import union_labelled
from holdfast.plans.engagement import notifications, study
from holdfast.plans.exploration import (
    churn_behaviour,
    churn_segments,
    exposure,
    overview,
)
from holdfast.runtime import run_concurrently, new_scratch_folder
from holdfast.sources import Sources, output_table


def _overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    means = (
        study.engagement_values(sources)
        .groupBy("measure")
        .agg(avg("value").alias("mean"))
    )
    open_rate = sources["notifications"].agg(true_fraction("opened").alias("mean"))
    return means.unionByName(open_rate.withColumn("measure", lit("opened")))


# Maps each report table to the job that builds it. The two exposure tests are added separately.
SECTIONS: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    "numeric_profile": overview.numeric_profile,
    "categorical_profile": overview.categorical_profile,
    "null_profile": overview.null_profile,
    "lessons_by_churn": churn_behaviour.lessons_box_by_churn,
    "engagement_histograms": study.engagement_histograms,
    "sessions_by_skill": study.sessions_by_skill,
    "notification_histogram": notifications.notification_count_histogram,
    "notification_funnel": notifications.notification_funnel,
    "overall_means": _overall_means,
    "churn_distribution": churn_segments.churn_distribution,
    "churn_by_segment": churn_segments.churn_rate_by_segment,
    "top_churn_countries": churn_segments.top_churn_countries,
    "anova": churn_segments.anova_churn_by_motivation,
    "chi_square": churn_segments.chi_square_churn,
}

EXPOSURE_TESTS = {
    "welch": inference.welch_t_test,
    "mann_whitney": inference.mann_whitney,
}


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the churn exploration on the full tables, write the report, and return headline metrics.

    Each section is written as a table in `output` and overwritten on rerun.
    """
    output = output or new_scratch_folder(spark, "report")
    report: dict[str, DataFrame] = {}

    def write_table(name: str, df: DataFrame) -> None:
        table = output_table(spark, output, name)
        table.replace(df)
        report[name] = table.read()

    def write_section(name: str) -> None:
        write_table(name, SECTIONS[name](spark, data_dir))

    def write_exposure_tests() -> None:
        users = exposure.notification_exposure(spark, data_dir)
        for name, test in EXPOSURE_TESTS.items():
            write_table(
                name, test(users, exposure.is_highly_exposed(), "retention_days")
            )

    run_concurrently(
        spark,
        [write_exposure_tests, *[partial(write_section, name) for name in SECTIONS]],
    )
    return _headline_metrics(report)


def _headline_metrics(report: Mapping[str, DataFrame]) -> DataFrame:
    def extract_metric(
        section: str, column: str, condition: Column | None = None
    ) -> DataFrame:
        df = report[section] if condition is None else report[section].filter(condition)
        return df.agg(F.max(column).cast("double").alias("metric_value"))

    row_counts = {
        f"{name}_rows": extract_metric(
            "null_profile", "row_count", col("table_name") == name
        )
        for name in ("users", "daily_activity", "churn_labels")
    }
    measure = col("measure")
    metrics = {
        "churn_rate": report["churn_distribution"].agg(
            F.sum(col("share") * col("churn_flag").cast("int")).alias("metric_value")
        ),
        "open_rate": extract_metric("overall_means", "mean", measure == "opened"),
        "mean_positive_xp": extract_metric(
            "overall_means", "mean", measure == "xp_gained"
        ),
        "mean_session_minutes": extract_metric(
            "overall_means", "mean", measure == "session_minutes"
        ),
        "anova_f": extract_metric("anova", "f_statistic"),
        "chi_square": extract_metric(
            "chi_square", "chi_square", col("attribute") == "gender"
        ),
        "welch_t": extract_metric("welch", "t_statistic"),
        "mann_whitney_u": extract_metric("mann_whitney", "u_statistic"),
    }
    return union_labelled("metric", row_counts | metrics)
