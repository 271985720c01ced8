"""Column-level change data capture, with a replica maintained solely from the change log.

The log and replica positions are committed atomically with their rows, so both steps are
idempotent. The replica is bucketed, and only buckets containing changed rows are rewritten.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.bloom import bloom_semi_join
from holdfast.operators.constraints import ConstraintError
from holdfast.operators.frames import literal_frame, make_struct, union_labelled
from holdfast.operators.merge import compute_net_changes
from holdfast.policy import CURRENT_LOAD_AT
from holdfast.runtime import (
    run_concurrently,
    fits_broadcast,
    input_bytes,
    materialize,
    new_scratch_folder,
    coalesce_if_small,
)
from holdfast.schemas import (
    BIGINT,
    DOUBLE,
    SNAPSHOTS,
    SOURCE_TABLES,
    STRING,
    TIMESTAMP,
    Field,
    TableSpec,
)
from holdfast.sources import Sources, TableGroup
from holdfast.sources.table_group import PART_COL, Change, repartition_for_write

CHANGE_LOG = TableSpec(
    "change_log",
    (
        Field("captured_at", TIMESTAMP),
        Field("row_id", BIGINT),
        Field("column_name", STRING),
        Field("operation", STRING),
        Field("new_text", STRING),
        Field("new_double", DOUBLE),
    ),
)
REPLICATION_BOOKMARKS = TableSpec(
    "positions", (Field("step", STRING), Field("reached", TIMESTAMP))
)


class Replication:
    """Manages the change `log` and typed `replica` of one table under a shared base directory."""

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec):
        self.spec = spec
        self.tables = TableGroup(spark, f"{base_dir}/{spec.name}")
        self.log, self.replica = self.tables[CHANGE_LOG], self.tables[spec]
        self.positions = dict.fromkeys(("logged", "applied"), datetime.min)
        self.positions.update(self.tables[REPLICATION_BOOKMARKS].read().collect())

    def capture(
        self, before: DataFrame, after: DataFrame, captured_at: datetime
    ) -> None:
        """Log column-level changes between `before` and `after`, treating missing rows as all null.

        This is a no-op if the log position is already at or past `captured_at`.
        """
        if captured_at <= self.positions["logged"]:
            return
        old, new = col("old"), col("new")
        operation = (
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
        )

        def pack_rows(df: DataFrame, alias: str) -> DataFrame:
            row_id = col(self.spec.key)
            row = struct(*self.spec.columns)
            return coalesce_if_small(df).select(
                row_id.alias("row_id"), row.alias(alias)
            )

        def diff_field(field: Field) -> Column:
            value = new[field.name]
            is_double = field.type == DOUBLE
            return make_struct(
                column_name=field.name,
                differs=~value.eqNullSafe(old[field.name]),
                new_text=lit(None if is_double else value).cast(STRING),
                new_double=lit(value if is_double else None).cast(DOUBLE),
            )

        changes = (
            pack_rows(before, "old")
            .join(pack_rows(after, "new"), "row_id", "full")
            .filter(~old.eqNullSafe(new))
            .select("*", inline(array(*map(diff_field, self.spec.fields))))
            .filter("differs")
            .withColumns(
                {"captured_at": timestamp_literal(captured_at), "operation": operation}
            )
        )
        with self._advancing("logged", captured_at) as txn:
            txn.replace(CHANGE_LOG, changes, _log_part_name(captured_at))

    def apply(self) -> None:
        """Apply all pending change log entries to the replica, across any number of captures."""
        last_applied = self.positions["applied"]
        last_logged = self.positions["logged"]
        if last_applied >= last_logged:
            return

        def get_latest_change(field: Field) -> Column:
            value = col("new_double" if field.type == DOUBLE else "new_text").alias(
                "value"
            )
            changed_at = when(col("column_name") == field.name, col("captured_at"))
            return max_by(struct(value), changed_at).alias(field.name)

        def merge_field(field: Field) -> Column:
            change = col("changes")[field.name]
            new_value = when(change.isNotNull(), change["value"].cast(field.type))
            return new_value.otherwise(col(field.name)).alias(field.name)

        key = self.spec.key
        replica_rows = self.replica.placed()
        unapplied = self.log.placed().filter(
            col(PART_COL) > _log_part_name(last_applied)
        )
        changes = (
            coalesce_if_small(unapplied)
            .groupBy(col("row_id").alias(key))
            .agg(struct(*map(get_latest_change, self.spec.fields)).alias("changes"))
        )
        bucket_mapping = replica_rows.select(key, PART_COL)
        if not fits_broadcast(bucket_mapping):
            bucket_mapping = bloom_semi_join(
                bucket_mapping, unapplied.withColumnRenamed("row_id", key), [key]
            )
        table_bytes = input_bytes(replica_rows if self.replica.exists() else unapplied)
        bucket = coalesce(PART_COL, _bucket_for_new_row(key, table_bytes))
        changes = materialize(
            changes.join(bucket_mapping, key, "left").withColumn(PART_COL, bucket)
        )

        affected_partitions = self.replica.partitions_of(coalesce_if_small(changes))
        rows_to_rewrite = replica_rows.filter(
            self.replica.partition_name().isin(affected_partitions)
        )
        merged = (
            coalesce_if_small(changes)
            .join(coalesce_if_small(rows_to_rewrite), [key, PART_COL], "full")
            .select(*map(merge_field, self.spec.fields), PART_COL)
            .dropna(subset=key)
        )
        with self._advancing("applied", last_logged) as txn:
            txn.write(
                self.spec,
                repartition_for_write(merged, self.spec),
                replacing=affected_partitions,
            )

    def verify(self, expected: DataFrame) -> None:
        """Raise `ConstraintError` unless the replica equals `expected`."""
        mismatch = compute_net_changes(
            self.replica.read(), expected, [self.spec.key]
        ).first()
        if mismatch:
            raise ConstraintError(
                f"The replica of {self.spec.name} differs in row {mismatch[0]}"
            )

    @contextmanager
    def _advancing(self, step: str, new_position: datetime) -> Iterator[Change]:
        """Yield a transaction that also advances `step` to `new_position` on commit."""
        with self.tables.change() as txn:
            yield txn
            position_df = literal_frame(
                txn.spark,
                [make_struct(step=step, reached=timestamp_literal(new_position))],
            )
            txn.replace(REPLICATION_BOOKMARKS, position_df, part=step)
        self.positions[step] = new_position


def source_change_replication(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    read_at: datetime = CURRENT_LOAD_AT,
) -> DataFrame:
    """Log column-level changes between consecutive snapshots and apply them to the replicas.

    The current tables are treated as a snapshot taken at `read_at`. A later run with the same
    `output` resumes from the last log position.
    """
    sources = Sources(spark, data_dir)
    output = output or new_scratch_folder(spark, "replication")

    def replicate_table(name: str) -> DataFrame:
        replication = Replication(spark, output, SOURCE_TABLES[name])
        snapshots = {
            ts: sources.as_of(ts, [name])[name] for ts in sources.snapshot_times(name)
        }
        replication.apply()
        for ts, snapshot in {**snapshots, read_at: sources[name]}.items():
            replication.capture(replication.replica.read(), snapshot, ts)
            replication.apply()
        replication.verify(sources[name])
        return replication.log.read()

    logs = run_concurrently(
        spark, [partial(replicate_table, name) for name in SNAPSHOTS]
    )
    return union_labelled("table_name", dict(zip(SNAPSHOTS, logs)))


def _log_part_name(captured_at: datetime) -> str:
    """Return the log partition name for a capture. Names sort chronologically."""
    return f"at-{captured_at.year:04d}{captured_at:%m%dT%H%M%S%f}"


def _bucket_for_new_row(key: str, table_bytes: int) -> Column:
    """Hash a new row's key to a bucket. Existing rows keep their buckets.

    The bucket count scales with table size, e.g. 4 for 30 kB and about 580 for 100 GB.
    """
    num_buckets = max(math.ceil(table_bytes ** (1 / 3) / 8), 1)
    return pmod(xxhash64(key), lit(num_buckets)).cast("string")
