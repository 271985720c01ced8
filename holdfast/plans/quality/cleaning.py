"""Clean copies of the source tables, with events deduplicated and foreign keys enforced.

Parent tables are cleaned before their children, so rejecting a row cascades to its dependents.
Validation uses a few narrow columns, and full rows are joined only to the rejected ids.
"""

from dataclasses import replace
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from holdfast.operators.constraints import ConstraintError, count_foreign_key_usage
from holdfast.operators.frames import empty_frame, union_all, union_labelled
from holdfast.operators.joins import lookup
from holdfast.operators.reconcile import checksums
from holdfast.runtime import (
    Folder,
    run_concurrently,
    fits_broadcast,
    materialize,
    new_scratch_folder,
)
from holdfast.schemas import (
    APP_TABLES,
    ARRIVED_AT,
    BIGINT,
    FOREIGN_KEYS,
    STRING,
    Field,
    ForeignKey,
    TableSpec,
)
from holdfast.sources import Sources, Table

QUARANTINE_FIELDS = (Field("reason", STRING), Field("first_id", BIGINT))


def get_clean_table(spark: SparkSession, target: str, spec: TableSpec) -> Table:
    """Return a table's clean copy, named so that any job can use `target` as its data folder."""
    return Table(spark, f"{target}/{spec.name}.parquet", spec.schema)


def get_quarantine_table(spark: SparkSession, target: str, spec: TableSpec) -> Table:
    """Return the table of rejected rows, with all source columns plus `reason` and `first_id`."""
    return Table.of(
        spark,
        f"{target}/quarantine",
        replace(spec, fields=(*spec.fields, *QUARANTINE_FIELDS)),
    )


def clean_sources(sources: Sources, target: str) -> Sources:
    """Write the eight clean tables and their quarantine tables to `target`, overwriting old ones.

    A table is published only if its foreign keys are valid and its clean and quarantined rows
    together reconcile with the source. Otherwise this raises `ConstraintError`.
    """
    spark = sources.spark
    if Folder(spark, target).address() == Folder(spark, sources.folder).address():
        raise ValueError("The clean tables must not take the place of their sources")
    sorter = TopologicalSorter(
        {s: [link.parent for link in _get_foreign_keys(s)] for s in APP_TABLES}
    )
    sorter.prepare()
    while ready_specs := sorter.get_ready():
        run_concurrently(
            spark,
            [
                partial(_clean_source_table, sources, target, spec)
                for spec in ready_specs
            ],
        )
        sorter.done(*ready_specs)
    return Sources(spark, target)


def find_duplicate_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the id of each duplicate event, with the id of its first occurrence as `first_id`.

    Duplicates match on every column except id and arrival time. A content hash finds the few
    candidates, and only those are compared in full. Null equals null, NaN equals NaN, and 0.0
    equals -0.0. Map-side aggregation and salting handle skew from heavily duplicated events.
    """
    content_cols = [field.name for field in spec.fields[1:] if field != ARRIVED_AT]
    df = events.select(spec.key, struct(*content_cols).alias("content"))
    df = df.withColumn("hash", xxhash64("content"))
    duplicate_hashes = materialize(
        df.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = materialize(
        lookup(df, duplicate_hashes, on="hash", spread_by=spec.key, how="left_semi")
    )
    first_ids = materialize(
        candidates.groupBy("content").agg(F.min(spec.key).alias("first_id"))
    )
    matched = lookup(
        candidates, first_ids, on="content", spread_by=spec.key, how="inner"
    )
    return matched.filter(col(spec.key) > col("first_id")).select(spec.key, "first_id")


def _get_foreign_keys(spec: TableSpec) -> list[ForeignKey]:
    return [link for link in FOREIGN_KEYS if link.child is spec]


def _broken_rows(sources: Sources, target: str, link: ForeignKey) -> DataFrame:
    """Return the id and `reason` of each row that references a missing or quarantined parent."""
    child = sources[link.child.name]
    primary_key = link.child.key
    clean_parents = get_clean_table(sources.spark, target, link.parent).read()
    quarantined_parents = get_quarantine_table(
        sources.spark, target, link.parent
    ).read()
    invalid_keys = (
        count_foreign_key_usage(child, clean_parents, link)
        .filter("is_orphan")
        .join(
            quarantined_parents.select(col(link.parent.key).alias("key"), "reason"),
            "key",
            "left",
        )
        .select(
            "key", when(col("reason").isNull(), "orphan").otherwise("parent_removed")
        )
        .toDF("_key", "reason")
    )
    child_keys = child.select(primary_key, col(link.column).alias("_key"))
    return lookup(
        child_keys,
        materialize(invalid_keys),
        on="_key",
        spread_by=primary_key,
        how="inner",
    ).drop("_key")


def _clean_source_table(sources: Sources, target: str, spec: TableSpec) -> None:
    spark, source = sources.spark, sources[spec.name]
    violations = [
        _broken_rows(sources, target, link) for link in _get_foreign_keys(spec)
    ]
    if ARRIVED_AT in spec.fields:
        violations.append(find_duplicate_events(source, spec))
    rejections = empty_frame(
        spark, TableSpec("verdicts", (spec.fields[0], *QUARANTINE_FIELDS)).schema
    )
    if violations:
        # "orphan" sorts before "parent_removed", so min() gives the intended precedence.
        first_id = F.min("first_id")
        reason = when(first_id.isNotNull(), "resent").otherwise(F.min("reason"))
        violations_by_id = union_all(
            [rejections, *violations], fill_missing=True
        ).groupBy(spec.key)
        rejections = materialize(
            violations_by_id.agg(reason.alias("reason"), first_id.alias("first_id"))
        )
    annotated = source.join(rejections, spec.key, "left")
    if violations and not fits_broadcast(rejections):
        annotated = materialize(annotated)

    quarantine_table = get_quarantine_table(spark, target, spec)
    quarantine_table.replace(annotated.filter(col("reason").isNotNull()))

    def validate_output(clean: DataFrame) -> None:
        sides = {
            "given": source,
            "parts": clean.union(quarantine_table.read().select(spec.columns)),
        }
        checksums_by_side = checksums(
            union_labelled("side", sides), "side", spec.columns
        )
        if checksums_by_side.get("given") != checksums_by_side.get("parts"):
            raise ConstraintError(
                f"The clean and quarantined rows are not all of {spec.name}"
            )
        for link in _get_foreign_keys(spec):
            parent = get_clean_table(spark, target, link.parent).read()
            if (
                orphan := count_foreign_key_usage(clean, parent, link)
                .filter("is_orphan")
                .first()
            ):
                raise ConstraintError(
                    f"{spec.name}.{link.column} still names {orphan.key}"
                )

    get_clean_table(spark, target, spec).replace(
        annotated.filter(col("reason").isNull()), check=validate_output
    )


def clean_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean copies of the eight source tables and list the quarantined rows.

    A row's `reason` is the first that applies: `resent` (a duplicate of event `first_id`), `orphan`
    (a foreign key has no parent row) or `parent_removed` (its parent was quarantined). Null foreign
    keys are valid. `output` can be used as the `data_dir` of the warehouse loads.
    """
    output = output or new_scratch_folder(spark, "clean")
    clean_sources(Sources(spark, data_dir), output)
    quarantined_by_table = {
        spec.name: get_quarantine_table(spark, output, spec)
        .read()
        .select(col(spec.key).alias("row_id"), "reason", "first_id")
        for spec in APP_TABLES
    }
    return union_labelled("table_name", quarantined_by_table)
