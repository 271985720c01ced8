"""Structured Streaming helpers for file sources, sinks and running checkpointed queries."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.operators.frames import empty_frame
from holdfast.runtime import Folder, short_lived_stages
from holdfast.schemas import TableSpec

# A backlog is processed in micro-batches of this size, which limits the work lost to a failure.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# By default Spark ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def read_inbox_stream(spark: SparkSession, inbox: str, spec: TableSpec) -> DataFrame:
    """Read the files in `<inbox>/<table>/` as a stream, using the table's declared schema."""
    read_options = {
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        "maxFileAge": MAX_FILE_AGE,
    }
    return (
        spark.readStream.schema(spec.schema)
        .options(**read_options)
        .parquet(f"{inbox}/{spec.name}")
    )


def build_file_sink_writer(
    df: DataFrame, output: str, spec: TableSpec
) -> DataStreamWriter:
    """Build a writer that appends to `<output>/<table>/` exactly once, using Spark's file sink."""
    writer = (
        df.select(spec.columns)
        .writeStream.format("parquet")
        .partitionBy(*spec.partition_by)
    )
    return writer.option("path", f"{output}/{spec.name}")


def read_file_sink(spark: SparkSession, output: str, spec: TableSpec) -> DataFrame:
    """Read the committed batches written through `build_file_sink_writer`."""
    return spark.read.schema(spec.schema).parquet(f"{output}/{spec.name}")


def build_state_store_writer(aggregated_df: DataFrame) -> DataStreamWriter:
    """Build a writer that keeps an aggregation in Spark's state store, for `read_state_store`.

    Each micro-batch writes only the keys it changes. Every aggregate's buffer must equal its
    result, which holds for count, min, max and `bit_or` but not for an average.
    """
    return aggregated_df.writeStream.outputMode("update").format("noop")


def read_state_store(spark: SparkSession, output: str, spec: TableSpec) -> DataFrame:
    """Read the last committed state of a `build_state_store_writer` query, from any session."""
    checkpoint = _checkpoint_path(output, spec.name)
    if not any(map(str.isdigit, Folder(spark, f"{checkpoint}/commits").names())):
        return empty_frame(spark, spec.schema)
    state_df = spark.read.format("statestore").load(checkpoint)
    # Spark names each value field after its aggregate function, so map the fields by position.
    value_schema = StructType(
        spec.schema.fields[len(state_df.schema["key"].dataType) :]
    )
    renamed_df = state_df.withColumn("value", state_df["value"].cast(value_schema))
    return renamed_df.select("key.*", "value.*").toDF(*spec.columns)


def to_batches(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `write_batch`. Failed batches are replayed."""
    return df.writeStream.foreachBatch(short_lived_stages()(write_batch))


def run_streams(
    output: str,
    every: str | None,
    streams: Iterable[tuple[TableSpec, DataStreamWriter]],
) -> None:
    """Run the streaming query for each table, with checkpoints under `output`.

    Each query processes the available data and stops before the next is taken from `streams`, so
    one can read another's output. With `every`, they all keep running at that trigger interval
    until one is stopped or fails.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as cleanup:
        queries = []
        for spec, writer in streams:
            writer = writer.option(
                "checkpointLocation", _checkpoint_path(output, spec.name)
            )
            queries.append(writer.trigger(**trigger).start())
            cleanup.callback(queries[-1].stop)
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass


def _checkpoint_path(output: str, table_name: str) -> str:
    return f"{output}/_checkpoints/{table_name}"
