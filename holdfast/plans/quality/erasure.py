"""Erasure of deleted accounts' data from stored tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from holdfast.functions.numbers import total
from holdfast.operators.constraints import ConstraintError
from holdfast.operators.frames import union_labelled
from holdfast.operators.joins import lookup
from holdfast.runtime import run_concurrently, new_scratch_folder
from holdfast.schemas import SOURCE_TABLES, USERS
from holdfast.sources import Sources, Table, output_table

USER_CHILD_TABLES = [
    spec
    for spec in SOURCE_TABLES.values()
    if "user_id" in spec.columns and spec is not USERS
]


class IncompleteErasureError(ConstraintError):
    """Raised when rows were erased from the tables but remain in `folders` from earlier runs."""

    def __init__(self, folders: list[str]):
        super().__init__(f"Earlier runs' folders still hold erased rows: {folders}")
        self.folders = folders


def erase_accounts(
    tables: Mapping[str, Table], accounts: DataFrame, output: str
) -> DataFrame:
    """Delete rows whose `user_id` is in `accounts` from `tables`; count erased and remaining rows.

    `output` holds the audit trail of one erasure. The accounts and their row counts are written
    first and reused on restart, followed by `report` and `leftover_folders`. Jobs never delete
    another run's folders, so if one still contains an erased row, this writes both tables and then
    raises `IncompleteErasureError` until the folder's owner has cleaned it up.
    """
    spark = accounts.sparkSession
    accounts_table, counts_table = (
        output_table(spark, output, name) for name in ("accounts", "row_counts")
    )
    if not accounts_table.exists():
        accounts_table.replace(accounts.select("user_id").dropna().distinct())
    ids_to_erase = accounts_table.read()
    if not counts_table.exists():
        counts = {
            name: _count_rows_to_erase(table.read(), ids_to_erase)
            for name, table in tables.items()
        }
        counts_table.replace(union_labelled("table_name", counts))

    def erase_from_table(table: Table) -> DataFrame:
        table.settle()
        if (
            not table.read()
            .select("user_id")
            .distinct()
            .join(ids_to_erase, "user_id")
            .isEmpty()
        ):
            df = table.read().withColumn("_content", xxhash64("*"))
            table.replace(
                lookup(
                    df,
                    ids_to_erase,
                    on="user_id",
                    spread_by="_content",
                    how="left_anti",
                )
            )
        return _find_folders_with_accounts(table, ids_to_erase)

    leftover_folders = run_concurrently(
        spark, [partial(erase_from_table, table) for table in tables.values()]
    )
    count_exprs = count("*").alias("rows_after"), count_distinct("user_id").alias(
        "users_after"
    )
    counts_after = {
        name: table.read().agg(*count_exprs) for name, table in tables.items()
    }
    report_table, leftovers_table = (
        output_table(spark, output, n) for n in ("report", "leftover_folders")
    )
    report_table.replace(
        counts_table.read().join(
            union_labelled("table_name", counts_after), "table_name"
        )
    )
    leftovers_table.replace(
        union_labelled("table_name", dict(zip(tables, leftover_folders)))
    )
    if folders := sorted(row.folder for row in leftovers_table.read().collect()):
        raise IncompleteErasureError(folders)
    return report_table.read()


def _find_folders_with_accounts(table: Table, accounts: DataFrame) -> DataFrame:
    """Return each `folder` of a table, including hidden ones, that contains rows for `accounts`."""
    reader = table.spark.read.schema(accounts.schema).option(
        "recursiveFileLookup", True
    )
    hidden_subpath = regexp_extract(
        "_metadata.file_path", "/_(replaced|unfinished)/write=[^/]+", 0
    )
    df = reader.parquet(table.path, *table.unused_folders())
    user_folders = df.select(
        "user_id", concat(lit(table.path), hidden_subpath).alias("folder")
    ).distinct()
    return user_folders.join(accounts, "user_id").select("folder").distinct()


def deleted_user_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the tables that reference users and erase deleted accounts from the copies.

    An account is deleted if it appears in a snapshot but not in `users`. The sources are unchanged.
    """
    sources = Sources(spark, data_dir)
    output = output or new_scratch_folder(spark, "erasure")
    copies = {spec.name: Table.of(spark, output, spec) for spec in USER_CHILD_TABLES}
    missing_tables = [name for name, copy in copies.items() if not copy.exists()]
    run_concurrently(
        spark, [partial(copies[name].replace, sources[name]) for name in missing_tables]
    )
    deleted_accounts = sources["user_snapshots"].join(
        sources["users"], "user_id", "left_anti"
    )
    return erase_accounts(copies, deleted_accounts, f"{output}/erasure")


def _count_rows_to_erase(df: DataFrame, accounts: DataFrame) -> DataFrame:
    flagged_accounts = accounts.withColumn("erased", lit(True))
    counts_by_user = (
        df.groupBy("user_id").count().join(flagged_accounts, "user_id", "left")
    )
    return counts_by_user.agg(
        total("count").alias("rows_before"),
        total(when(col("erased"), col("count"))).alias("rows_erased"),
        count("erased").alias("users_erased"),
    )
