"""Incremental loads for the three fact tables.

There are three load strategies. `append_since` selects events at or after a bookmark and scans only
the latest month partitions of the fact, but misses older, late-arriving rows. `append_untaken` and
`backfill` select rows that arrived since the bookmark, and reconcile daily checksums to verify that
nothing else is missing. All are idempotent: a fact's new rows, rejected rows and bookmark are
committed atomically.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from holdfast.functions.dates import date_id, day_of, timestamp_literal, month_id
from holdfast.operators.bloom import bloom_semi_join
from holdfast.operators.frames import union_all
from holdfast.operators.joins import skew_aware_hash, lookup
from holdfast.operators.keys import (
    FILE_COL,
    assign_keys_by_file,
    assign_keys_within_files,
    join_within_files,
    count_rows_per_partition,
    target_file_count,
    with_file_ids,
)
from holdfast.operators.reconcile import find_missing_rows, exclude_existing_keys
from holdfast.operators.spellings import map_spellings_to_keys
from holdfast.plans.warehouse.bookmarks import Bookmark, read_bookmark
from holdfast.plans.warehouse.star import (
    ACTIVITY_MEASURES,
    DIM_NOTIFICATION_TYPE,
    DIM_USER,
    FACT_DAILY_ACTIVITY,
    FACT_NOTIFICATION,
    FACT_SESSION,
    NOTIFICATION_MEASURES,
    REJECTED_ACTIVITY,
    SESSION_MEASURES,
    SUPERSEDED_ACTIVITY,
    Warehouse,
)
from holdfast.runtime import fits_broadcast, materialize
from holdfast.schemas import (
    DAILY_ACTIVITY,
    EVENT_TIME_COLUMNS,
    NOTIFICATIONS,
    SESSIONS,
    Field,
    TableSpec,
)
from holdfast.sources import Sources
from holdfast.sources.table_group import Change

Lookup = Callable[..., DataFrame]

UNDATED_MONTH = 0


@dataclass(frozen=True)
class Run:
    """Context for one load or streaming micro-batch: sources, target warehouse and run timestamp.

    With `merge_spellings`, notification types that differ in case or trailing spaces share a key.
    """

    sources: Sources
    warehouse: Warehouse
    at: datetime
    batch_id: int | None = None
    merge_spellings: bool = False

    def current_users(self) -> DataFrame:
        """Return the surrogate key of each user's current version."""
        return (
            self.warehouse[DIM_USER]
            .read()
            .filter("is_current")
            .select("user_id", "user_sk")
        )


@dataclass(frozen=True)
class FactSpec:
    """Configuration for loading an event table into a fact table.

    `with_keys` adds the dimension keys using only the columns in `references`, and `details` lists
    the `read_resolved` columns specific to this fact. Events without a matching user go to
    `rejects`; if that is unset, they load with a null user key. With a `superseded` table, a
    backfill skips events whose user and day are already loaded and records them there.
    `fallback_time` names the column to use when the event time is null.
    """

    table: TableSpec
    source: TableSpec
    with_keys: Callable[[DataFrame, Run, Lookup], DataFrame]
    details: tuple[str, ...]
    rejects: TableSpec | None = None
    superseded: TableSpec | None = None
    fallback_time: str | None = None
    references: tuple[str, ...] = ("user_id",)

    @property
    def job_name(self) -> str:
        """The job name under which the fact's bookmark is stored."""
        return f"load_{self.table.name}"

    def bookmark(self, warehouse: Warehouse) -> Bookmark:
        return read_bookmark(warehouse, self.job_name, self.source.name)

    @property
    def event_time(self) -> Field:
        return self.source.pick(EVENT_TIME_COLUMNS[self.source.name])[0]

    def happened_since(self, since: datetime) -> Column:
        """Return a pushdown-friendly predicate for events at or after `since`."""
        time_col = col(self.event_time.name)
        lower_bound = timestamp_literal(since).cast(self.event_time.type)
        if self.fallback_time:
            return (time_col >= lower_bound) | (
                time_col.isNull() & (col(self.fallback_time) >= lower_bound)
            )
        return time_col >= lower_bound

    def dated(self, events: DataFrame) -> DataFrame:
        """Add `date_id` and `month_id` columns derived from the event time.

        Events with no timestamp get a null date and go to the `UNDATED_MONTH` partition. Backfills
        and streams load them, but filtering by bookmark never selects them.
        """
        day = coalesce(
            *map(day_of, filter(None, (self.event_time.name, self.fallback_time)))
        )
        month = coalesce(month_id(day), lit(UNDATED_MONTH))
        return events.withColumns({"date_id": date_id(day), "month_id": month})


def _with_activity_keys(activity: DataFrame, run: Run, look_up: Lookup) -> DataFrame:
    churn_flags = run.sources["churn_labels"].select("user_id", "churn_flag")
    return look_up(activity, run.current_users(), churn_flags, on="user_id")


def _with_session_keys(sessions: DataFrame, run: Run, look_up: Lookup) -> DataFrame:
    enrolments = run.sources["user_courses"].select(
        "user_course_id", col("user_course_id").alias("user_course_sk")
    )
    with_user_key = look_up(sessions, run.current_users(), on="user_id")
    return look_up(with_user_key, enrolments, on="user_course_id")


def _with_notification_keys(sent: DataFrame, run: Run, look_up: Lookup) -> DataFrame:
    types = run.warehouse[DIM_NOTIFICATION_TYPE].read().drop("first_seen_at")
    if run.merge_spellings:
        spelling_keys = map_spellings_to_keys(
            sent, types, "notification_type", "notification_type_sk"
        )
        types = materialize(spelling_keys)
    with_user_key = look_up(sent, run.current_users(), on="user_id")
    return look_up(with_user_key, types, on="notification_type")


ACTIVITY_FACT = FactSpec(
    FACT_DAILY_ACTIVITY,
    DAILY_ACTIVITY,
    _with_activity_keys,
    details=(*ACTIVITY_MEASURES, "churn_flag"),
    rejects=REJECTED_ACTIVITY,
    superseded=SUPERSEDED_ACTIVITY,
)
SESSION_FACT = FactSpec(
    FACT_SESSION,
    SESSIONS,
    _with_session_keys,
    details=("user_course_sk", *SESSION_MEASURES),
    fallback_time="session_end",
    references=("user_id", "user_course_id"),
)
NOTIFICATION_FACT = FactSpec(
    FACT_NOTIFICATION,
    NOTIFICATIONS,
    _with_notification_keys,
    details=("notification_type_sk", "notification_type", *NOTIFICATION_MEASURES),
    references=("user_id", "notification_type"),
)
FACTS = (ACTIVITY_FACT, SESSION_FACT, NOTIFICATION_FACT)


def append_since(
    run: Run, fact: FactSpec, since: datetime, bookmark: Bookmark | None = None
) -> None:
    """Append events at or after `since`, skipping loaded ids. Date columns are compared by day."""
    events = fact.dated(
        run.sources[fact.source.name].filter(fact.happened_since(since))
    )
    table = run.warehouse[fact.table]
    if table.exists():
        recent_facts = table.read().filter(
            col("month_id") >= month_id(lit(since.date()))
        )
        events = exclude_existing_keys(events, recent_facts, fact.source.key)
    with run.warehouse.change() as txn:
        append_events(txn, run, fact, events, bookmark)


def append_untaken(run: Run, fact: FactSpec) -> None:
    """Append all events whose ids are missing from the fact, including late arrivals.

    A rejected event is quarantined once and reprocessed when its user appears in the dimension.
    """
    bookmark = fact.bookmark(run.warehouse)
    with run.warehouse.change() as txn:
        append_events(
            txn,
            run,
            fact,
            _find_unloaded_events(run, fact, bookmark),
            bookmark,
            quarantine_once=True,
        )


def backfill(run: Run, fact: FactSpec) -> None:
    """Like `append_untaken`, but skip activity rows whose user and day are already in the fact."""
    table = run.warehouse[fact.table]
    if not (fact.superseded and table.exists()):
        return append_untaken(run, fact)
    bookmark = fact.bookmark(run.warehouse)
    events = _find_unloaded_events(run, fact, bookmark)
    grain = ["user_id", "date_id"]
    rows_per_month = count_rows_per_partition(events, "month_id")
    candidate_keys = (
        table.read().filter(col("month_id").isin(*rows_per_month)).select(grain)
    )
    loaded_keys = (
        bloom_semi_join(candidate_keys, events, grain)
        .distinct()
        .withColumn("is_loaded", lit(True))
    )
    events = lookup(
        events, materialize(loaded_keys), on=grain, spread_by=fact.source.key
    )
    with run.warehouse.change() as txn:
        txn.write(fact.superseded, events.filter("is_loaded"))
        new_events = events.filter(col("is_loaded").isNull())
        append_events(txn, run, fact, new_events, bookmark, quarantine_once=True)


def _find_unloaded_events(run: Run, fact: FactSpec, bookmark: Bookmark) -> DataFrame:
    """Return `dated` events, excluding loaded rows, superseded rows and still-unmatched rejects."""
    events = fact.dated(run.sources[fact.source.name])
    key = fact.source.key
    if not run.warehouse[fact.table].exists():
        return events
    columns = [key, "month_id", "date_id"]
    processed_dfs = [
        run.warehouse[spec].read() for spec in (fact.table, fact.superseded) if spec
    ]
    if fact.rejects:
        rejected = fact.dated(run.warehouse[fact.rejects].read())
        users = run.current_users()
        unmatched = lookup(
            rejected, users, on="user_id", spread_by=key, how="left_anti"
        )
        processed_dfs.append(unmatched.select(columns).distinct())
    processed_keys = union_all(df.select(columns) for df in processed_dfs)
    missing = find_missing_rows(
        events,
        processed_keys,
        key,
        by=columns[1:],
        arrival="arrived_at",
        held_through=bookmark.last_load_ts,
    )
    return materialize(missing)


def append_events(
    txn: Change,
    run: Run,
    fact: FactSpec,
    events: DataFrame,
    bookmark: Bookmark | None = None,
    quarantine_once: bool = False,
) -> None:
    """Add surrogate keys to new `dated` events and write them with the updated bookmark."""
    previous_bookmark = bookmark or fact.bookmark(run.warehouse)
    bookmark = previous_bookmark.at(run.at, run.batch_id)
    rows_per_month = count_rows_per_partition(events, "month_id")
    if not rows_per_month:
        if bookmark != previous_bookmark:
            bookmark.store(txn)
        return
    look_up = partial(
        lookup, sample_from=events, row_count=sum(rows_per_month.values())
    )
    if fits_broadcast(run.current_users()):
        resolved = fact.with_keys(
            events, run, partial(look_up, spread_by=fact.source.key)
        )
        unmatched = resolved.filter(col("user_sk").isNull())
        file_count = None
    else:
        resolved, unmatched, file_count = _resolve_keys_by_file(
            run, fact, events, rows_per_month, look_up
        )
    if fact.rejects:
        _quarantine_rows(txn, run, fact, unmatched, quarantine_once)
        resolved = resolved.filter(col("user_sk").isNotNull())
    fact_rows = with_key_audit_columns(
        resolved.withColumn("created_at", timestamp_literal(run.at)), run.at
    )
    bookmark.store(
        txn,
        append_fact_rows(
            txn, fact, fact_rows, rows_per_month, bookmark.last_key, file_count
        ),
    )


def _resolve_keys_by_file(
    run: Run,
    fact: FactSpec,
    events: DataFrame,
    rows_per_month: Mapping[int, int],
    look_up: Lookup,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the events with dimension keys, any rejected events, and the output file count.

    Events are shuffled only once, by output file. Dimensions are joined only to each file's
    distinct natural keys, a small set because a user's events for a month share a file.
    """
    target_files = target_file_count(events.sparkSession, sum(rows_per_month.values()))
    user_hash = skew_aware_hash(events, "user_id", fact.source.key, target_files)
    events_with_file_id, file_count = with_file_ids(
        events, "month_id", user_hash, rows_per_month
    )
    natural_keys = events_with_file_id.select(FILE_COL, *fact.references).distinct()
    key_mapping = materialize(
        fact.with_keys(natural_keys, run, partial(look_up, spread_by=FILE_COL))
    )
    resolved = join_within_files(
        events_with_file_id, key_mapping, fact.references, file_count
    )
    return (
        resolved,
        (
            _find_events_without_user(events, key_mapping, fact.source.key)
            if fact.rejects
            else None
        ),
        file_count,
    )


def _find_events_without_user(
    events: DataFrame, key_mapping: DataFrame, id_col: str
) -> DataFrame:
    """Return events whose `user_id` is null or has a null user key in `key_mapping`."""
    unmatched_users = materialize(
        key_mapping.filter(col("user_sk").isNull()).select("user_id").distinct()
    )
    unmatched_events = lookup(
        events, unmatched_users, on="user_id", spread_by=id_col, how="left_semi"
    )
    return unmatched_events.unionByName(events.filter(col("user_id").isNull()))


def append_fact_rows(
    txn: Change,
    fact: FactSpec,
    df: DataFrame,
    rows_per_month: Mapping[int, int],
    last_key: int,
    file_count: int | None = None,
) -> DataFrame:
    """Assign surrogate keys to prepared fact rows, write the rows and return their keys.

    `rows_per_month` may be approximate. Pass `file_count` if `df` is already partitioned into one
    task per output file.
    """
    key_col = fact.table.key
    column_args = {
        "partition_by": "month_id",
        "split_by": "awaits_user",
        "row_id": fact.source.key,
    }
    if file_count:
        keyed = assign_keys_within_files(
            df, last_key, key_col, file_count=file_count, **column_args
        )
    else:
        keyed = assign_keys_by_file(
            df, last_key, key_col, sizes=rows_per_month, **column_args
        )
    return txn.write(fact.table, keyed).select(fact.table.key)


def with_key_audit_columns(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add or update `keyed_at` and `awaits_user` after a user key lookup."""
    has_user_key = col("user_sk").isNotNull()
    return df.withColumns(
        {
            "keyed_at": when(has_user_key, timestamp_literal(run_at)),
            "awaits_user": ~has_user_key & col("user_id").isNotNull(),
        }
    )


def _quarantine_rows(
    txn: Change, run: Run, fact: FactSpec, unmatched: DataFrame, quarantine_once: bool
) -> None:
    """Write rejected rows once per run, or once across all runs with `quarantine_once`.

    Streaming batches skip deduplication because a stream never delivers a row twice.
    """
    if run.batch_id is None:
        existing_rejects = run.warehouse[fact.rejects].read()
        if not quarantine_once:
            existing_rejects = existing_rejects.filter(
                col("rejected_at") == timestamp_literal(run.at)
            )
        unmatched = unmatched.join(existing_rejects, fact.source.key, "left_anti")
    txn.write(
        fact.rejects, unmatched.withColumn("rejected_at", timestamp_literal(run.at))
    )


def read_resolved(warehouse: Warehouse, fact: FactSpec) -> DataFrame:
    """Read a fact and resolve its keys to the user id, user version and any notification type."""
    users = warehouse[DIM_USER].read()
    users = users.select(
        "user_sk", "user_id", col("effective_from").alias("user_version_from")
    )
    fact_rows = warehouse[fact.table].read().drop("user_id")
    resolved = lookup(fact_rows, users, on="user_sk", spread_by=fact.source.key)
    if fact is NOTIFICATION_FACT:
        types = warehouse[DIM_NOTIFICATION_TYPE].read()
        resolved = lookup(
            resolved,
            types,
            on="notification_type_sk",
            spread_by=fact.source.key,
            sample_from=fact_rows,
        )
    return resolved
