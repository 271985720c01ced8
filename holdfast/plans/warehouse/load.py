"""Warehouse load strategies. Run one on a schedule; the two that keep history can be mixed.

A failed load can be retried with the same arguments. Every commit is atomic, fact loads skip
existing rows, and a bookmark advances in the same transaction as its rows. Missing tables are
created on first write.

Strings are compared exactly. With `merge_spellings`, notification types that differ only in case or
trailing spaces share a surrogate key. It can be enabled at any time; existing keys never change.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial

from holdfast.plans.warehouse import dimensions
from holdfast.plans.warehouse.bookmarks import (
    NEVER_LOADED,
    mark_run_complete,
    read_bookmarks,
)
from holdfast.plans.warehouse.facts import (
    FACTS,
    FactSpec,
    Run,
    append_since,
    append_untaken,
    backfill,
)
from holdfast.plans.warehouse.repair import repair_user_keys
from holdfast.plans.warehouse.star import Warehouse
from holdfast.runtime import run_concurrently, utc_now
from holdfast.sources import Sources

GOLD_MARKER = "run_gold_load"
SIMPLE_MARKER = "run_simple_load"
CATCH_UP_MARKER = "run_catch_up_load"


def gold_load(
    sources: Sources,
    location: str,
    run_at: datetime,
    look_back: timedelta = timedelta(0),
    merge_spellings: bool = False,
) -> Warehouse:
    """Merge all dimensions, keeping user history, and load each fact from its bookmark.

    Late-arriving events with an event time before the bookmark are missed unless they fall within
    the `look_back` window. Use `late_arrival_audit` to size that window.
    """
    run = _start_run(sources, location, run_at, GOLD_MARKER, merge_spellings)
    merge_dimensions(run, keep_history=True)
    append_from_bookmarks(run, FACTS, look_back)
    mark_run_complete(run.warehouse, GOLD_MARKER, run.at)
    return run.warehouse


def simple_load(
    sources: Sources,
    location: str,
    run_at: datetime | None = None,
    merge_spellings: bool = False,
) -> Warehouse:
    """Overwrite dimension attributes (SCD Type 1) and backfill missing fact rows."""
    run = _start_run(
        sources, location, run_at or utc_now(), SIMPLE_MARKER, merge_spellings
    )
    merge_dimensions(run, keep_history=False)
    run_concurrently(sources.spark, [partial(backfill, run, fact) for fact in FACTS])
    mark_run_complete(run.warehouse, SIMPLE_MARKER, run.at)
    return run.warehouse


def catch_up_load(
    sources: Sources, location: str, run_at: datetime, merge_spellings: bool = False
) -> Warehouse:
    """Load all missing events, including late arrivals, and repair keys for late-arriving users.

    User history is kept. Only the user and notification type dimensions, which the facts look up,
    are merged.
    """
    run = _start_run(sources, location, run_at, CATCH_UP_MARKER, merge_spellings)
    merge_fact_dimensions(run)
    repair_user_keys(run.warehouse, sources["churn_labels"], run.at)
    run_concurrently(
        sources.spark, [partial(append_untaken, run, fact) for fact in FACTS]
    )
    mark_run_complete(run.warehouse, CATCH_UP_MARKER, run.at)
    return run.warehouse


def merge_types(run: Run) -> None:
    """Update the notification type dimension."""
    notifications = run.sources["notifications"]
    dimensions.merge_notification_types(
        run.warehouse, notifications, run.at, run.merge_spellings
    )


def merge_fact_dimensions(run: Run) -> None:
    """Update the user (SCD Type 2) and notification type dimensions."""
    sources, warehouse = run.sources, run.warehouse
    steps = [
        partial(dimensions.merge_user_history, warehouse, sources["users"], run.at),
        partial(merge_types, run),
    ]
    run_concurrently(warehouse.spark, steps)


def merge_dimensions(run: Run, keep_history: bool) -> None:
    """Update all six dimensions concurrently, except that courses must run after languages."""
    sources, warehouse = run.sources, run.warehouse
    merge_users = (
        dimensions.merge_user_history if keep_history else dimensions.overwrite_users
    )

    def merge_catalog() -> None:
        dimensions.merge_languages(
            warehouse, sources["languages"], only_changed=keep_history
        )
        dimensions.merge_courses(warehouse, sources["courses"])

    steps = [
        merge_catalog,
        partial(merge_users, warehouse, sources["users"], run.at),
        partial(dimensions.merge_devices, warehouse, sources["users"], run.at),
        partial(merge_types, run),
        partial(dimensions.fill_calendar, warehouse),
    ]
    run_concurrently(warehouse.spark, steps)


def append_from_bookmarks(
    run: Run, facts: Iterable[FactSpec], look_back: timedelta = timedelta(0)
) -> None:
    """Load each fact incrementally from its bookmark and advance the bookmark to the run time."""

    def append_fact(fact: FactSpec) -> None:
        bookmark = fact.bookmark(run.warehouse)
        append_since(
            run, fact, max(bookmark.last_load_ts - look_back, NEVER_LOADED), bookmark
        )

    run_concurrently(
        run.warehouse.spark, [partial(append_fact, fact) for fact in facts]
    )


def _start_run(
    sources: Sources,
    location: str,
    run_at: datetime,
    marker: str,
    merge_spellings: bool,
) -> Run:
    """Create a run, raising `ValueError` if it would corrupt the user dimension."""
    warehouse = Warehouse(sources.spark, location)
    bookmarks = read_bookmarks(warehouse)
    incompatible_markers = (
        {GOLD_MARKER, CATCH_UP_MARKER} if marker == SIMPLE_MARKER else {SIMPLE_MARKER}
    )
    if bookmarks.keys() & incompatible_markers:
        raise ValueError(f"{location} is filled by the other kind of load")
    if run_at < bookmarks.get(marker, NEVER_LOADED):
        raise ValueError(
            f"{location} was last loaded at {bookmarks[marker]}, after {run_at}"
        )
    return Run(sources, warehouse, run_at, merge_spellings=merge_spellings)
