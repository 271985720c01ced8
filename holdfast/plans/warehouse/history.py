"""Snapshot-based change data capture and point-in-time user profile lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.operators.frames import union_all
from holdfast.operators.joins import asof_join
from holdfast.operators.merge import compute_net_changes
from holdfast.runtime import materialize
from holdfast.schemas import COURSES, LANGUAGES, SNAPSHOTS, USERS, TableSpec
from holdfast.sources import Sources


def changes_since_snapshot(sources: Sources, spec: TableSpec) -> DataFrame:
    """Return the net changes from a table's latest snapshot to its current state."""
    snapshots = sources[SNAPSHOTS[spec.name].name]
    latest_snapshot = snapshots.filter(
        col("snapshot_at") == snapshots.agg(F.max("snapshot_at")).scalar()
    )
    return compute_net_changes(
        latest_snapshot.drop("snapshot_at").distinct(), sources[spec.name], [spec.key]
    )


def user_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the net inserts, updates and deletes of users since the last snapshot."""
    return changes_since_snapshot(Sources(spark, data_dir), USERS)


def catalog_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the languages and courses inserted, updated or deleted since their last snapshot.

    Each row holds the after image, or the before image for a delete. Columns that belong to the
    other table are null.
    """
    sources = Sources(spark, data_dir)

    def get_table_changes(spec: TableSpec) -> DataFrame:
        changes = changes_since_snapshot(sources, spec).withColumnRenamed(
            spec.key, "row_id"
        )
        return changes.select(lit(spec.name).alias("table_name"), "*")

    return union_all(map(get_table_changes, (LANGUAGES, COURSES)), fill_missing=True)


def sessions_with_profile_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its user's latest profile snapshot as of the session start.

    Fact tables instead reference the profile current at load time, which may be a later version.
    """
    sources = Sources(spark, data_dir)
    sessions = sources["sessions"].select("session_id", "user_id", "session_start")
    profiles = sources["user_snapshots"].select(
        "user_id",
        col("snapshot_at").alias("profile_at"),
        "country",
        "device_type",
        "plus_subscribed",
    )
    return asof_join(
        sessions,
        materialize(profiles.distinct()),
        on="user_id",
        left_time="session_start",
        right_time="profile_at",
        spread_by="session_id",
    ).drop("session_start")
