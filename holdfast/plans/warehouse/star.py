"""Star schema table definitions and the warehouse that stores them."""

import uuid
from functools import cache, partial

from pyspark.sql import SparkSession

from holdfast.runtime import new_scratch_folder
from holdfast.schemas import (
    BIGINT,
    BOOLEAN,
    COURSES,
    DAILY_ACTIVITY,
    DATE,
    INT,
    LANGUAGES,
    NOTIFICATIONS,
    SESSIONS,
    STRING,
    TIMESTAMP,
    USERS,
    Field,
    TableSpec,
)
from holdfast.sources import TableGroup
from holdfast.sources.catalog import Namespace, list_published_namespaces

# Source columns passed through to the warehouse unchanged.
COURSE_ATTRIBUTES = (
    "difficulty_level",
    "total_lessons",
    "avg_completion_time_days",
    "created_date",
)
ACTIVITY_MEASURES = (
    "lessons_completed",
    "xp_gained",
    "time_spent_minutes",
    "streak_days",
    "daily_goal_met",
    "plus_active",
)
SESSION_MEASURES = (
    "session_start",
    "session_end",
    "exercises_completed",
    "accuracy_percentage",
    "skill_practiced",
    "hearts_lost",
    "gems_earned",
)
NOTIFICATION_MEASURES = ("opened", "clicked", "response_time_seconds", "channel")

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_id", INT),
        Field("full_date", DATE),
        *[
            Field(name, INT)
            for name in ("year", "quarter", "month", "day", "day_of_week")
        ],
        Field("is_weekend", BOOLEAN),
    ),
)

DIM_LANGUAGE = TableSpec(
    "dim_language", (Field("language_sk", BIGINT), *LANGUAGES.fields)
)

DIM_COURSE = TableSpec(
    "dim_course",
    (
        Field("course_sk", BIGINT),
        Field("course_id", BIGINT),
        Field("target_language_sk", BIGINT),
        Field("base_language_sk", BIGINT),
        *COURSES.pick(*COURSE_ATTRIBUTES),
    ),
)

DIM_USER = TableSpec(
    "dim_user",
    (
        Field("user_sk", BIGINT),
        *USERS.fields,
        Field("effective_from", TIMESTAMP),
        Field("effective_to", TIMESTAMP),
        Field("is_current", BOOLEAN),
        Field("record_hash", STRING),
    ),
    partition_by=("is_current",),
)

DIM_DEVICE = TableSpec(
    "dim_device",
    (
        Field("device_sk", BIGINT),
        Field("device_type", STRING),
        Field("first_seen_at", TIMESTAMP),
    ),
)

DIM_NOTIFICATION_TYPE = TableSpec(
    "dim_notification_type",
    (
        Field("notification_type_sk", BIGINT),
        Field("notification_type", STRING),
        Field("first_seen_at", TIMESTAMP),
    ),
)


def _build_fact_table_spec(
    name: str, surrogate_key: str, source: TableSpec, *fields: Field
) -> TableSpec:
    """Build a fact table spec, retaining source ids to identify loaded rows and their users.

    `created_at` is when an event was loaded, and `keyed_at` is when its user key was resolved. Rows
    awaiting a late-arriving user are partitioned separately, so key repair rewrites no other rows.
    """
    key_fields = (
        Field(surrogate_key, BIGINT),
        source.fields[0],
        Field("date_id", INT),
        Field("user_sk", BIGINT),
    )
    audit_fields = (Field("created_at", TIMESTAMP), Field("keyed_at", TIMESTAMP))
    partition_fields = (Field("awaits_user", BOOLEAN), Field("month_id", INT))
    columns = (
        *key_fields,
        *source.pick("user_id"),
        *fields,
        *audit_fields,
        *partition_fields,
    )
    return TableSpec(name, columns, partition_by=("awaits_user", "month_id"))


FACT_DAILY_ACTIVITY = _build_fact_table_spec(
    "fact_daily_activity",
    "fact_sk",
    DAILY_ACTIVITY,
    *DAILY_ACTIVITY.pick(*ACTIVITY_MEASURES),
    Field("churn_flag", BOOLEAN),
)

FACT_SESSION = _build_fact_table_spec(
    "fact_session",
    "fact_session_sk",
    SESSIONS,
    Field("user_course_sk", BIGINT),
    *SESSIONS.pick(*SESSION_MEASURES),
)

FACT_NOTIFICATION = _build_fact_table_spec(
    "fact_notification",
    "fact_notification_sk",
    NOTIFICATIONS,
    Field("notification_type_sk", BIGINT),
    *NOTIFICATIONS.pick(*NOTIFICATION_MEASURES),
)

REJECTED_ACTIVITY = TableSpec(
    "rejected_daily_activity", (*DAILY_ACTIVITY.fields, Field("rejected_at", TIMESTAMP))
)

# Activity rows skipped by a backfill because the fact already had a row for that user and day.
SUPERSEDED_ACTIVITY = TableSpec(
    "superseded_daily_activity",
    FACT_DAILY_ACTIVITY.pick("activity_id", "date_id", "month_id"),
)

ETL_METADATA = TableSpec(
    "etl_metadata",
    (
        Field("job_name", STRING),
        Field("table_name", STRING),
        Field("last_load_ts", TIMESTAMP),
        Field("last_rows_processed", BIGINT),
        Field("last_key", BIGINT),
        Field("last_batch_id", BIGINT),
    ),
)

# Version of the `users` source files that a stream last merged into the user dimension.
MERGED_USERS = TableSpec("merged_users", (Field("source_version", STRING),))

DIMENSIONS = (
    DIM_DATE,
    DIM_LANGUAGE,
    DIM_COURSE,
    DIM_USER,
    DIM_DEVICE,
    DIM_NOTIFICATION_TYPE,
)
FACT_TABLES = (FACT_DAILY_ACTIVITY, FACT_SESSION, FACT_NOTIFICATION)
PUBLISHED_TABLES = (*DIMENSIONS, *FACT_TABLES, ETL_METADATA)
ALL_TABLES = (*PUBLISHED_TABLES, REJECTED_ACTIVITY, SUPERSEDED_ACTIVITY, MERGED_USERS)


class Warehouse(TableGroup):
    """A star schema stored at `location`, by default a new directory in shared scratch space.

    All load state is read from the warehouse tables.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location or new_scratch_folder(spark, "warehouse"))
        self._namespace = cache(partial(Namespace, self, PUBLISHED_TABLES))

    def publish(self, namespace: str) -> None:
        """Register the tables as `<namespace>.<table>` for all sessions sharing the catalog.

        The published tables reflect later commits from jobs that use the same catalog.
        """
        self._namespace(namespace.lower()).create()

    def namespaces(self) -> list[Namespace]:
        """Return the namespaces in the session's catalog where this warehouse is published."""
        return list(
            filter(
                Namespace.exists, map(self._namespace, list_published_namespaces(self))
            )
        )

    def default_namespace(self) -> str:
        """Return a deterministic namespace name derived only from the warehouse location."""
        return f"star_{uuid.uuid5(uuid.NAMESPACE_URL, self.home.address()).hex}"

    def announce(self) -> None:
        for namespace in self.namespaces():
            namespace.switch()

    def register_views(self) -> None:
        """Register the current version of each table as a temp view with the same name."""
        for spec in ALL_TABLES:
            self[spec].read().createOrReplaceTempView(spec.name)
