"""Late-arrival auditing and reconciliation of the event tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, greatest, lit, when

from holdfast.functions.dates import day_of, month_id
from holdfast.functions.numbers import total
from holdfast.operators.frames import union_labelled
from holdfast.operators.ordered import cumulative_window
from holdfast.schemas import EVENT_TIME_COLUMNS
from holdfast.sources import Sources


def late_arrival_audit(
    spark: SparkSession, data_dir: str, coverage_percent: int = 99
) -> DataFrame:
    """Count the late-arriving rows that a nightly load would miss, per event table and month.

    `lookback_days` is the shortest lookback that covers `coverage_percent` of the month's rows.
    """
    sources = Sources(spark, data_dir)

    def get_delays(table_name: str) -> DataFrame:
        event_day = day_of(EVENT_TIME_COLUMNS[table_name])
        delay = greatest(datediff(day_of("arrived_at"), event_day), lit(0))
        return sources[table_name].select(event_day.alias("day"), delay.alias("delay"))

    group_cols = ["source_table", "month_id"]
    events = union_labelled(
        "source_table", {name: get_delays(name) for name in EVENT_TIME_COLUMNS}
    )
    # Pre-aggregate by day and days of delay, so the date range bounds each window partition's size.
    counts = events.groupBy("source_table", "day", "delay").count()
    cumulative_rows = F.sum("count").over(cumulative_window(group_cols, ["delay"]))
    coverage_threshold = (
        F.sum("count").over(Window.partitionBy(group_cols)) * coverage_percent
    )
    return (
        counts.withColumn("month_id", month_id("day"))
        .withColumn("is_enough", cumulative_rows * 100 >= coverage_threshold)
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("row_count"),
            total(when(col("delay") > 0, col("count"))).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
            F.min(when(col("is_enough"), col("delay"))).alias("lookback_days"),
        )
    )


def activity_session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-days on which the daily reports and the session log disagree.

    The findings are `no_sessions` (lessons without a session), `no_report` (sessions without a
    report) and `no_lessons` (sessions, but the reports show no lesson).
    """
    sources = Sources(spark, data_dir)
    reports = sources["daily_activity"].select(
        "user_id",
        col("activity_date").alias("study_date"),
        lit(True).alias("is_report"),
        "lessons_completed",
    )
    sessions = sources["sessions"].select(
        "user_id",
        day_of("session_start").alias("study_date"),
        lit(False).alias("is_report"),
    )
    user_days = (
        reports.unionByName(sessions, allowMissingColumns=True)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "study_date")
        .agg(
            count_if("is_report").alias("activity_rows"),
            count_if(~col("is_report")).alias("session_rows"),
            (count_if(col("lessons_completed") > 0) > 0).alias("is_active"),
        )
    )
    finding = (
        when(col("session_rows") == 0, when(col("is_active"), "no_sessions"))
        .when(col("activity_rows") == 0, "no_report")
        .when(~col("is_active"), "no_lessons")
    )
    return user_days.select(
        "user_id",
        "study_date",
        finding.alias("finding"),
        "activity_rows",
        "session_rows",
    ).dropna(subset="finding")
