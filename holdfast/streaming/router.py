"""Route the landing stream into one partition per target table, plus a quarantine partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdfast.plans.ingest.payloads import (
    TARGET_TABLES,
    allow_duplicate_json_keys,
    with_parsed_payloads,
)
from holdfast.schemas import LANDING_ROWS, STRING, Field, TableSpec
from holdfast.streaming.feeds import (
    read_inbox_stream,
    read_file_sink,
    run_streams,
    build_file_sink_writer,
)

ROUTED_LINES = TableSpec(
    "routed_lines",
    (*LANDING_ROWS.fields, Field("route", STRING)),
    partition_by=("route",),
)


def with_route(landing_df: DataFrame) -> DataFrame:
    """Add `route`: the target table if known and the payload is a JSON object, else quarantine."""
    is_routable = col("target_table").isin(*TARGET_TABLES) & col("document").isNotNull()
    route = when(is_routable, col("target_table")).otherwise("quarantine")
    return with_parsed_payloads(landing_df).withColumn("route", route).drop("document")


def stream_landing_router(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> DataFrame:
    """Deduplicate messages and write each once, to its target table's partition or to quarantine.

    The state store retains every `line_id` and no other columns, so duplicates are dropped however
    late they arrive, and a micro-batch never has to read earlier output.
    """
    allow_duplicate_json_keys(spark)
    routed_stream = with_route(
        read_inbox_stream(spark, inbox, LANDING_ROWS).dropDuplicates(["line_id"])
    )
    run_streams(
        output,
        every,
        [(ROUTED_LINES, build_file_sink_writer(routed_stream, output, ROUTED_LINES))],
    )
    routed_df = read_file_sink(spark, output, ROUTED_LINES)
    return routed_df.select("line_id", "route", "user_id", "received_at", "payload")
