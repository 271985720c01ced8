"""Publish the star schema tables to the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from holdfast.operators.frames import union_labelled
from holdfast.plans.warehouse.load import gold_load
from holdfast.plans.warehouse.replay import last_two_runs
from holdfast.plans.warehouse.star import FACT_TABLES, Warehouse
from holdfast.sources import output_table

FACT_TABLES_BY_COUNT_COLUMN = dict(
    zip(("activity_rows", "session_rows", "notification_rows"), FACT_TABLES)
)


def publish(spark: SparkSession, location: str, namespace: str) -> None:
    """Register the warehouse tables as `<namespace>.<table>` for all sessions sharing the catalog.

    The namespace and its tables are created if absent. Later commits become visible atomically
    without a refresh, and dropping the tables does not delete the underlying data.
    """
    Warehouse(spark, location).publish(namespace)


def rows_by_month_and_plan(spark: SparkSession, namespace: str) -> DataFrame:
    """Count published fact rows and distinct users by month (0 if not in `dim_date`) and plan."""

    def read_table(table_name: str) -> DataFrame:
        return spark.table(f"`{namespace}`.{table_name}")

    facts = {
        name: read_table(spec.name).select("date_id", "user_sk")
        for name, spec in FACT_TABLES_BY_COUNT_COLUMN.items()
    }
    month = coalesce(col("year") * 100 + col("month"), lit(0))
    plan = when(col("user_id").isNull(), "unknown").when(col("plus_subscribed"), "plus")
    return (
        union_labelled("counted_as", facts)
        # Safe to broadcast: the date dimension has one row per day for eleven years.
        .join(broadcast(read_table("dim_date")), "date_id", "left")
        .groupBy(month.alias("month_id"), "user_sk")
        .agg(*[count_if(col("counted_as") == name).alias(name) for name in facts])
        .join(read_table("dim_user"), "user_sk", "left")
        .groupBy("month_id", plan.otherwise("free").alias("plan"))
        .agg(
            *[F.sum(name).alias(name) for name in facts],
            count_distinct("user_id").alias("user_count"),
        )
    )


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load and publish the warehouse twice, reporting counts from another session after each load.

    If `namespace` is omitted, one is generated from the warehouse location.
    """
    reader_session = spark.newSession()
    runs = last_two_runs(spark, data_dir, output)
    location = runs[-1].warehouse.folder
    namespace = namespace or runs[-1].warehouse.default_namespace()
    report_table = output_table(spark, location, "published_counts")
    for run_no, run in enumerate(runs, start=1):
        gold_load(run.sources, location, run.at)
        publish(spark, location, namespace)
        published_counts = rows_by_month_and_plan(reader_session, namespace)
        report_table.append(published_counts.select(lit(run_no).alias("run_no"), "*"))
    return report_table.read()
