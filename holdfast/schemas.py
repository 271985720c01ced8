"""Source table schemas: columns, defaults, constraints and foreign keys."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column and its constraints on new values. Jobs enforce these, since Parquet does not."""

    name: str
    type: DataType
    required: bool = False
    default: object = None
    max_length: int | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name and columns. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the requested order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values should reference the parent table's primary key."""

    child: TableSpec
    column: str
    parent: TableSpec


AGE_RANGE = (18, 100)
ARRIVED_AT = Field("arrived_at", TIMESTAMP, required=True)
SNAPSHOT_AT = Field("snapshot_at", TIMESTAMP, required=True)

LANGUAGES = TableSpec(
    "languages",
    (
        Field("language_id", BIGINT, required=True),
        Field("language_name", STRING, required=True, max_length=50),
        Field("popularity_score", DOUBLE),
        Field("script_type", STRING, max_length=20),
        Field("native_speakers_millions", INT),
    ),
)

COURSES = TableSpec(
    "courses",
    (
        Field("course_id", BIGINT, required=True),
        Field("target_language_id", BIGINT),
        Field("base_language_id", BIGINT),
        Field("difficulty_level", INT),
        Field("total_lessons", INT),
        Field("avg_completion_time_days", DOUBLE),
        Field("created_date", DATE),
    ),
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", BIGINT, required=True),
        Field("signup_date", DATE, required=True),
        Field("age", INT, bounds=AGE_RANGE),
        Field("gender", STRING, max_length=20),
        Field("country", STRING, max_length=50),
        Field("device_type", STRING, max_length=20),
        Field("referral_source", STRING, max_length=50),
        Field("learning_motivation", STRING, max_length=50),
        Field("email_verified", BOOLEAN),
        Field("plus_subscribed", BOOLEAN, default=False),
    ),
)

USER_COURSES = TableSpec(
    "user_courses",
    (
        Field("user_course_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("course_id", BIGINT),
        Field("start_date", DATE, required=True),
        Field("current_level", INT, default=1),
        Field("total_xp", INT, default=0),
        Field("crown_count", INT, default=0),
        Field("coin_count", INT, default=0),
    ),
)

DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    (
        Field("activity_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("activity_date", DATE, required=True),
        Field("lessons_completed", INT, default=0),
        Field("xp_gained", INT, default=0),
        Field("time_spent_minutes", DOUBLE, default=0),
        Field("streak_days", INT, default=0),
        Field("daily_goal_met", BOOLEAN, default=False),
        Field("leaderboard_rank", INT),
        Field("plus_active", BOOLEAN, default=False),
        ARRIVED_AT,
    ),
)

SESSIONS = TableSpec(
    "sessions",
    (
        Field("session_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("user_course_id", BIGINT),
        Field("session_start", TIMESTAMP, required=True),
        Field("session_end", TIMESTAMP),
        Field("exercises_completed", INT, default=0),
        Field("accuracy_percentage", DOUBLE),
        Field("skill_practiced", STRING, max_length=50),
        Field("hearts_lost", INT, default=0),
        Field("gems_earned", INT, default=0),
        ARRIVED_AT,
    ),
)

NOTIFICATIONS = TableSpec(
    "notifications",
    (
        Field("notification_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("sent_date", TIMESTAMP, required=True),
        Field("notification_type", STRING, max_length=50),
        Field("opened", BOOLEAN, default=False),
        Field("clicked", BOOLEAN, default=False),
        Field("response_time_seconds", INT),
        Field("channel", STRING, max_length=20),
        ARRIVED_AT,
    ),
)

CHURN_LABELS = TableSpec(
    "churn_labels",
    (
        Field("user_id", BIGINT, required=True),
        Field("churn_flag", BOOLEAN, default=False),
        Field("churn_date", DATE),
        Field("last_active_date", DATE),
        Field("churn_reason_category", STRING, max_length=50),
        Field("retention_days", INT),
        Field("reactivation_attempts", INT, default=0),
    ),
)

LANDING_ROWS = TableSpec(
    "landing_rows",
    (
        Field("line_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("target_table", STRING),
        Field("received_at", TIMESTAMP, required=True),
        Field("payload", STRING),
    ),
)

NOTIFICATION_TRIALS = TableSpec(
    "notification_trials",
    (
        Field("user_id", BIGINT, required=True),
        Field("trial_date", DATE, required=True),
        Field("held_out", BOOLEAN),
    ),
)

APP_TABLES = (
    LANGUAGES,
    COURSES,
    USERS,
    USER_COURSES,
    DAILY_ACTIVITY,
    SESSIONS,
    NOTIFICATIONS,
    CHURN_LABELS,
)

# Each table's event-time column, as opposed to its arrival time.
EVENT_TIME_COLUMNS = {
    DAILY_ACTIVITY.name: "activity_date",
    SESSIONS.name: "session_start",
    NOTIFICATIONS.name: "sent_date",
}

# Full table snapshots from earlier warehouse loads, keyed by source table name.
SNAPSHOTS = {
    spec.name: replace(spec, name=name, fields=(*spec.fields, SNAPSHOT_AT))
    for spec, name in (
        (LANGUAGES, "language_snapshots"),
        (COURSES, "course_snapshots"),
        (USERS, "user_snapshots"),
        (USER_COURSES, "user_course_snapshots"),
        (CHURN_LABELS, "churn_label_snapshots"),
    )
}

SOURCE_TABLES = {
    spec.name: spec
    for spec in (*APP_TABLES, *SNAPSHOTS.values(), LANDING_ROWS, NOTIFICATION_TRIALS)
}

FOREIGN_KEYS = (
    ForeignKey(COURSES, "target_language_id", LANGUAGES),
    ForeignKey(COURSES, "base_language_id", LANGUAGES),
    ForeignKey(USER_COURSES, "user_id", USERS),
    ForeignKey(USER_COURSES, "course_id", COURSES),
    ForeignKey(DAILY_ACTIVITY, "user_id", USERS),
    ForeignKey(SESSIONS, "user_id", USERS),
    ForeignKey(SESSIONS, "user_course_id", USER_COURSES),
    ForeignKey(NOTIFICATIONS, "user_id", USERS),
    ForeignKey(CHURN_LABELS, "user_id", USERS),
)
