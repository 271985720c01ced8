"""Load the landing feed into the source tables.

Each record is written with its `line_id` to either its target table or the quarantine table, never
both. A run processes only records found in neither, so it is idempotent and safe to restart at
any point.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from holdfast.operators.constraints import conform_to_schema, build_row_rules
from holdfast.operators.frames import union_all, union_labelled
from holdfast.operators.keys import assign_keys
from holdfast.plans.ingest.payloads import (
    TARGET_TABLES,
    allow_duplicate_json_keys,
    read_payloads,
)
from holdfast.runtime import run_concurrently, materialize, new_scratch_folder
from holdfast.schemas import BIGINT, LANDING_ROWS, STRING, USERS, Field, TableSpec
from holdfast.sources import Sources, Table

QUARANTINE = TableSpec("quarantine", (*LANDING_ROWS.fields, Field("outcome", STRING)))

# Outcome for each type of rule violation. If a record violates several, the first listed applies.
RULE_OUTCOMES = {
    "required": "missing_required",
    "length": "too_long",
    "range": "age_range",
}


class LandingStore:
    """The landing feed's four target tables and its quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quarantine = Table.of(spark, folder, QUARANTINE)
        lineage_field = Field("line_id", BIGINT)
        self.tables = {
            name: Table.of(
                spark, folder, replace(spec, fields=(*spec.fields, lineage_field))
            )
            for name, spec in TARGET_TABLES.items()
        }

    def create(self, sources: Sources) -> None:
        """Create the quarantine table and initialize each missing target table from its source."""

        def initialize_table(name: str) -> None:
            if not self.tables[name].exists():
                self.tables[name].replace(
                    sources[name].withColumn("line_id", lit(None))
                )

        run_concurrently(
            self.spark,
            [
                self.quarantine.create,
                *[partial(initialize_table, name) for name in TARGET_TABLES],
            ],
        )

    def ingest(self, landing_df: DataFrame) -> None:
        """Append new records to their target tables if valid, otherwise quarantine them."""
        has_known_target = coalesce(
            col("target_table").isin(*TARGET_TABLES), lit(False)
        )
        unrouted_df = landing_df.filter(~has_known_target).dropDuplicates(["line_id"])
        new_unrouted_df = unrouted_df.join(
            self.quarantine.read(), "line_id", "left_anti"
        )
        rejected_dfs = run_concurrently(
            self.spark,
            [partial(self._load, landing_df, spec) for spec in TARGET_TABLES.values()],
        )
        self.quarantine.append(
            union_all(
                [
                    new_unrouted_df.withColumn("outcome", lit("unknown_table")),
                    *rejected_dfs,
                ]
            )
        )

    def outcomes(self) -> DataFrame:
        """Return each record's ingestion outcome, derived from the stored tables."""
        line_ids = {
            name: table.read().select("line_id") for name, table in self.tables.items()
        }
        loaded_df = union_labelled("target_table", line_ids).dropna(subset="line_id")
        quarantined_df = self.quarantine.read().select(
            "line_id", "target_table", "outcome"
        )
        return quarantined_df.unionByName(
            loaded_df.withColumn("outcome", lit("loaded"))
        )

    def _load(self, landing_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Load one table's valid new records and return the rejected ones."""
        table = self.tables[spec.name]
        existing_df = table.read()
        processed_ids = union_all(
            df.select("line_id") for df in (existing_df, self.quarantine.read())
        )
        new_df = materialize(
            _validate_lines(landing_df, spec).join(
                processed_ids, "line_id", "left_anti"
            )
        )
        if spec is USERS:
            new_df = _reject_duplicate_signups(new_df, existing_df)
        valid_df = new_df.filter(col("outcome").isNull())
        if spec is not USERS:
            valid_df = assign_keys(
                valid_df, existing_df, spec.key, order_by=["line_id"], rescan=True
            )
        table.append(valid_df.withColumnRenamed("received_at", "arrived_at"))
        return conform_to_schema(new_df.filter(col("outcome").isNotNull()), QUARANTINE)


def _validate_lines(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and deduplicate one table's records, setting `outcome` to any rejection reason."""
    df = read_payloads(landing_df, spec)
    rules = build_row_rules(field for field in spec.fields if field.name in df.columns)
    violations: list[Column] = [
        when(rule.broken, outcome)
        for rule_name, outcome in RULE_OUTCOMES.items()
        for rule in rules
        if rule.name == rule_name
    ]
    df = df.withColumn("outcome", coalesce("fault", *violations)).drop("fault")
    if spec is not USERS:
        # Valid events are never quarantined, so null out their payloads to reduce shuffle size.
        df = df.withColumn("payload", when(col("outcome").isNotNull(), col("payload")))
    return df.dropDuplicates(["line_id"])


def _reject_duplicate_signups(signups_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Accept each new user's first valid signup and mark other valid signups `duplicate_key`."""
    accepted_df = (
        signups_df.filter(col("outcome").isNull())
        .groupBy("user_id")
        .agg(F.min("line_id").alias("line_id"))
        .join(users_df, "user_id", "left_anti")
        .select("line_id", lit(True).alias("accepted"))
    )
    duplicate_outcome = when(col("accepted").isNull(), "duplicate_key")
    flagged_df = signups_df.join(accepted_df, "line_id", "left")
    return flagged_df.withColumn(
        "outcome", coalesce("outcome", duplicate_outcome)
    ).drop("accepted")


def source_tables_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the raw messages, append the valid ones to their tables and quarantine the rest.

    Returns each record's outcome: `loaded`, or the first that applies of `unknown_table`,
    `malformed`, `bad_type`, `missing_required`, `too_long`, `age_range` and `duplicate_key`.
    """
    allow_duplicate_json_keys(spark)
    sources = Sources(spark, data_dir)
    store = LandingStore(spark, output or new_scratch_folder(spark, "ingest"))
    store.create(sources)
    store.ingest(sources["landing_rows"])
    return store.outcomes()
