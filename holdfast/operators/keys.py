"""Surrogate key assignment that starts above existing keys and is independent of partitioning."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, expr, lit, pmod, row_number

from holdfast.operators.ordered import number_rows
from holdfast.runtime import task_count, coalesce_if_small

FILE_COL = "_file"

# A task buffers its file's full rows twice, for sorting and numbering. Larger files would spill.
MAX_ROWS_PER_FILE = 1_000_000


def _max_stored_key(stored_df: DataFrame, name: str) -> Column:
    max_key_df = coalesce_if_small(stored_df.select(name)).agg(F.max(name))
    return coalesce(max_key_df.scalar(), lit(0))


def assign_keys(
    new_df: DataFrame,
    stored_df: DataFrame,
    name: str,
    *,
    order_by: Sequence[str],
    rescan: bool = False,
) -> DataFrame:
    """Assign consecutive keys in `order_by` order, starting at the maximum stored key plus 1."""
    numbered_df = number_rows(new_df, name, order_by=order_by, rescan=rescan)
    return numbered_df.withColumn(name, col(name) + _max_stored_key(stored_df, name))


def count_rows_per_partition(df: DataFrame, partition_by: str) -> dict[int, int]:
    """Count the rows for each table partition, such as each month."""
    return dict(sorted(df.groupBy(partition_by).count().collect()))


def assign_keys_by_file(
    new_df: DataFrame,
    last_key: int,
    name: str,
    *,
    partition_by: str,
    split_by: str,
    row_id: str,
    sizes: Mapping[int, int],
) -> DataFrame:
    """Assign unique keys above `last_key` and repartition the rows for a partitioned write.

    Only the write's shuffle is needed. See `with_file_ids` and `assign_keys_within_files`.
    """
    with_file_ids_df, file_count = with_file_ids(
        new_df, partition_by, F.hash(row_id), sizes
    )
    column_kwargs = {
        "partition_by": partition_by,
        "split_by": split_by,
        "row_id": row_id,
    }
    partitioned_df = with_file_ids_df.repartitionById(file_count, FILE_COL)
    return assign_keys_within_files(
        partitioned_df, last_key, name, file_count=file_count, **column_kwargs
    )


def target_file_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of output files for `row_count` rows, with one task per file."""
    return max(task_count(spark, row_count), math.ceil(row_count / MAX_ROWS_PER_FILE))


def with_file_ids(
    df: DataFrame, partition_by: str, row_hash: Column, sizes: Mapping[int, int]
) -> tuple[DataFrame, int]:
    """Add `FILE_COL` by `row_hash` within each partition; return the DataFrame and file count.

    Using `sizes` from `count_rows_per_partition`, each partition is split into similarly sized
    files, one per task. This avoids both writing a file for every task-partition pair and
    writing the largest partition in a single task.
    """
    row_count = sum(sizes.values())
    rows_per_file = row_count / target_file_count(df.sparkSession, row_count)
    files_per_partition = [math.ceil(size / rows_per_file) for size in sizes.values()]
    *file_offsets, file_count = accumulate(files_per_partition, initial=0)

    def lookup_by_partition(values: list[int]) -> Column:
        entries = ", ".join(
            f"{partition}, {value}" for partition, value in zip(sizes, values)
        )
        return expr(f"map({entries})")[col(partition_by)]

    file_id = lookup_by_partition(file_offsets) + pmod(
        row_hash, lookup_by_partition(files_per_partition)
    )
    return df.withColumn(FILE_COL, file_id), file_count


def join_within_files(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], file_count: int
) -> DataFrame:
    """Run a null-safe inner join of rows with the same `FILE_COL`, using one task per file.

    The join does not sort `left_df`, and numbering and writing the result needs no further shuffle.
    """
    aliases = {name: f"_their_{name}" for name in (FILE_COL, *join_keys)}
    conditions = [
        col(FILE_COL) == col(aliases[FILE_COL]),
        *[equal_null(key, aliases[key]) for key in join_keys],
    ]
    build_df = right_df.withColumnsRenamed(aliases).repartitionById(
        file_count, aliases[FILE_COL]
    )
    joined_df = left_df.repartitionById(file_count, FILE_COL).join(
        build_df.hint("shuffle_hash"), conditions
    )
    return joined_df.drop(*aliases.values())


def assign_keys_within_files(
    partitioned_df: DataFrame,
    last_key: int,
    name: str,
    *,
    partition_by: str,
    split_by: str,
    row_id: str,
    file_count: int,
) -> DataFrame:
    """Assign unique keys above `last_key` to rows already partitioned into one task per `FILE_COL`.

    With n files, file f uses positions f, f + n, f + 2n and so on. This leaves gaps in the keys,
    but no file depends on another's row count. Each task's rows are split into two files by the
    `split_by` flag, and are output sorted by that flag and their table partition.
    """
    file_window = Window.partitionBy(split_by, partition_by, FILE_COL).orderBy(row_id)
    position = (row_number().over(file_window).cast("bigint") - 1) * file_count + col(
        FILE_COL
    )
    surrogate_key = 2 * position + col(split_by).cast("int") + last_key + 1
    return partitioned_df.withColumn(name, surrogate_key).drop(FILE_COL)
