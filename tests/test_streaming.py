"""Test each stream with edge-case data delivered in randomly ordered batches and one crash.

The crash is simulated after a micro-batch is written but before Spark commits it, forcing a replay.
"""

import os
import random
import time
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast import streaming
from holdfast.plans.warehouse.facts import FACTS, NOTIFICATION_FACT
from holdfast.plans.warehouse.star import FACT_SESSION, REJECTED_ACTIVITY, Warehouse
from holdfast.policy import CUTOFF_DATE
from holdfast.schemas import SOURCE_TABLES
from holdfast.sources import Sources
from holdfast.streaming.facts import stream_fact
from holdfast.streaming.state import read_daily_funnel
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    list_parquet_files,
    read_rows,
    collect_dicts,
    run_sql,
    shuffled_rows,
    corrupt_files,
    collect_sorted_tuples,
    write_sources,
)

NUM_ARRIVAL_BATCHES = 2


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(tmp_path):
    """Add a Parquet file to a table's inbox atomically, so streams never read a partial file."""
    file_ids = count()

    def write_input_file(table_name: str, rows: list[dict]) -> None:
        staged_file = tmp_path / f"{next(file_ids)}.parquet"
        input_dir = tmp_path / "inbox" / table_name
        pq.write_table(create_arrow_table(SOURCE_TABLES[table_name], rows), staged_file)
        input_dir.mkdir(parents=True, exist_ok=True)
        (input_dir / staged_file.name).hardlink_to(staged_file)

    return write_input_file


def simulate_crash_before_commit(output: str) -> None:
    """Delete each checkpoint's latest commit, as if the query crashed just before writing it."""
    commit_dirs = list(Path(output).glob("_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink()


@pytest.fixture
def stream(spark, awkward, inbox, deliver, output):
    def run_with_replay(job: Callable, *table_names: str) -> list[dict]:
        run_stream = partial(job, spark, inbox=inbox, output=output)
        for batch_index in range(NUM_ARRIVAL_BATCHES):
            for name in table_names:
                rows = read_rows(awkward, name)
                random.Random(5).shuffle(rows)
                deliver(name, rows[batch_index::NUM_ARRIVAL_BATCHES])
            if batch_index == 0:
                run_stream()
                simulate_crash_before_commit(output)
        return collect_dicts(run_stream())

    return run_with_replay


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_one_to_one(rows: list[dict], key_col: str, value_col: str) -> None:
    pairs = {(row[key_col], row[value_col]) for row in rows}
    assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs})
    assert all((k is None) == (v is None) for k, v in pairs)


def test_activity_is_either_loaded_or_quarantined(spark, stream, awkward, output):
    rows = stream(
        partial(streaming.stream_fact_daily_activity, data_dir=awkward),
        "daily_activity",
    )
    expected_sql = """SELECT activity_id, user_id, time_spent_minutes, churn_flag FROM daily_activity
                JOIN users USING (user_id) LEFT JOIN churn_labels USING (user_id)"""
    columns = ("activity_id", "user_id", "time_spent_minutes", "churn_flag")
    assert_same_rows(select_columns(rows, *columns), run_sql(expected_sql, awkward))
    assert_one_to_one(rows, "user_sk", "user_id")
    rejected_rows = collect_dicts(
        Warehouse(spark, output)[REJECTED_ACTIVITY].read().drop("rejected_at")
    )
    assert_same_rows(
        rejected_rows,
        run_sql("FROM daily_activity ANTI JOIN users USING (user_id)", awkward),
    )


def test_sessions_are_loaded_exactly_once(spark, stream, awkward, output):
    rows = stream(partial(streaming.stream_fact_session, data_dir=awkward), "sessions")
    expected_sql = """SELECT session_id, u.user_id, e.user_course_id AS user_course_sk, session_start
                  FROM sessions s LEFT JOIN users u ON u.user_id = s.user_id
                  LEFT JOIN user_courses e ON e.user_course_id = s.user_course_id"""
    columns = ("session_id", "user_id", "user_course_sk", "session_start")
    assert_same_rows(select_columns(rows, *columns), run_sql(expected_sql, awkward))
    keys = collect_sorted_tuples(
        Warehouse(spark, output)[FACT_SESSION].read(), FACT_SESSION.key
    )
    assert len(set(keys)) == len(rows)


def test_notification_type_keys_are_stable_across_batches(stream, awkward):
    rows = stream(
        partial(streaming.stream_fact_notification, data_dir=awkward), "notifications"
    )
    columns = ("notification_id", "notification_type", "channel")
    assert_same_rows(
        select_columns(rows, *columns),
        select_columns(read_rows(awkward, "notifications"), *columns),
    )
    assert_one_to_one(rows, "notification_type_sk", "notification_type")


def test_router_writes_each_line_exactly_once(stream, awkward):
    expected_sql = """
        SELECT DISTINCT line_id,
               CASE WHEN NOT json_valid(payload) THEN 'quarantine'
                    WHEN json_type(payload) = 'OBJECT' AND target_table
                         IN ('users', 'daily_activity', 'sessions', 'notifications')
                    THEN target_table
                    ELSE 'quarantine' END AS route,
               user_id, received_at, payload
        FROM landing_rows"""
    assert_same_rows(
        stream(streaming.stream_landing_router, "landing_rows"),
        run_sql(expected_sql, awkward),
    )


def test_stale_snapshot_does_not_overwrite_newer_profile(stream, awkward):
    profiles = {}
    for snapshot in sorted(
        read_rows(awkward, "user_snapshots"), key=lambda row: row["snapshot_at"]
    ):
        snapshot_at = snapshot.pop("snapshot_at")
        first_seen = profiles.get(snapshot["user_id"], {}).get(
            "first_seen_at", snapshot_at
        )
        profiles[snapshot["user_id"]] = snapshot | {
            "first_seen_at": first_seen,
            "last_seen_at": snapshot_at,
        }
    assert_same_rows(
        stream(streaming.stream_user_profiles, "user_snapshots"),
        list(profiles.values()),
    )


def test_late_notifications_are_aggregated_by_event_date(stream, awkward):
    expected_sql = """SELECT sent_date::DATE AS sent_day, channel, count(*) AS sent_count,
                         count(*) FILTER (opened) AS opened_count,
                         count(*) FILTER (clicked) AS clicked_count, avg(opened::INT) AS open_rate
                  FROM notifications WHERE channel IS NOT NULL GROUP BY ALL"""
    rows = stream(streaming.stream_daily_notification_funnel, "notifications")
    assert_same_rows(rows, run_sql(expected_sql, awkward))


def test_late_activity_merges_streaks(stream, awkward):
    dates_by_user = defaultdict(set)
    for row in read_rows(awkward, "daily_activity"):
        if (row["lessons_completed"] or 0) > 0 and row["activity_date"] <= CUTOFF_DATE:
            dates_by_user[row["user_id"]].add(row["activity_date"])
    expected = [
        {
            "user_id": user_id,
            "active_days": len(active_dates),
            "last_active_date": max(active_dates),
            "last_streak": next(
                n
                for n in count()
                if max(active_dates) - timedelta(n) not in active_dates
            ),
            "churn_flag": (CUTOFF_DATE - max(active_dates)).days > 30,
        }
        for user_id, active_dates in dates_by_user.items()
        if user_id is not None
    ]
    assert_same_rows(
        stream(streaming.stream_user_churn_state, "daily_activity"), expected
    )


def test_churn_state_resumed_at_later_date_matches_fresh_run(
    spark, inbox, deliver, output
):
    user_days = [(1, date(2025, 7, 1)), (1, date(2025, 10, 14)), (2, date(2025, 9, 1))]
    activity_rows = [
        {"user_id": u, "activity_date": day, "lessons_completed": 1}
        for u, day in user_days
    ]
    deliver("daily_activity", activity_rows)
    run_stream = partial(streaming.stream_user_churn_state, spark, inbox)
    assert collect_sorted_tuples(run_stream(output)) == [
        (1, 1, date(2025, 7, 1), 1, True)
    ]
    expected = [(1, 2, date(2025, 10, 14), 1, False), (2, 1, date(2025, 9, 1), 1, True)]
    for output_dir in (output, f"{output}-fresh"):
        assert (
            collect_sorted_tuples(run_stream(output_dir, as_of=date(2025, 10, 15)))
            == expected
        )


def test_conversion_is_reattributed_to_late_arriving_earlier_session(
    stream, awkward, any_size
):
    expected_sql = """
        SELECT DISTINCT ON (notification_id)
               notification_id, user_id, sent_date, session_id, session_start
        FROM notifications JOIN sessions USING (user_id)
        WHERE clicked AND session_start BETWEEN sent_date AND sent_date + INTERVAL 1 HOUR
        ORDER BY session_start, session_id"""
    rows = stream(
        streaming.stream_notification_conversions, "notifications", "sessions"
    )
    assert_same_rows(rows, run_sql(expected_sql, awkward))


def test_very_late_row_reads_and_rewrites_only_affected_partitions(
    spark, inbox, deliver, output, tmp_path
):
    def make_session(session_id: int, start: datetime) -> dict:
        return {"session_id": session_id, "user_id": 1, "session_start": start}

    sent_times = [
        datetime(2018, 12, 31, 23, 50),
        datetime(2025, 3, 1, 9),
        datetime(2025, 8, 1, 9),
    ]
    minute = timedelta(minutes=1)
    deliver(
        "notifications",
        [
            {"user_id": 1, "sent_date": sent_at, "clicked": True}
            for sent_at in sent_times
        ],
    )
    deliver(
        "sessions",
        [
            make_session(n, sent_at + 30 * minute)
            for n, sent_at in enumerate(sent_times, start=1)
        ],
    )
    streaming.stream_notification_conversions(spark, inbox, output)

    corrupt_files(tmp_path.glob("output/**/month_id=202503/*.parquet"))
    files_before = list_parquet_files(tmp_path / "output" / "matches")
    deliver(
        "sessions",
        [
            make_session(4, sent_times[0] + 20 * minute),
            make_session(5, sent_times[2] + 40 * minute),
        ],
    )
    matches_df = streaming.stream_notification_conversions(spark, inbox, output)
    assert collect_sorted_tuples(matches_df, "notification_id", "session_id") == [
        (1, 4),
        (2, 2),
        (3, 3),
    ]
    rewritten_df = spark.read.parquet(
        *map(str, list_parquet_files(tmp_path / "output" / "matches") - files_before)
    )
    assert collect_sorted_tuples(rewritten_df, "notification_id") == [(1,), (3,)]


def test_router_does_not_read_its_own_output(spark, inbox, deliver, output, tmp_path):
    # Synthetic payload with duplicate JSON keys.
    base_line = {"target_table": "users", "payload": '{"x": 1, "x": {"y": 1, "y": 2}}'}
    lines = [
        base_line | {"line_id": n, "received_at": datetime(2025, 9, n)}
        for n in (1, 2, 3)
    ]
    session = spark.newSession()
    deliver("landing_rows", lines[:2])
    streaming.stream_landing_router(session, inbox, output)

    files_before = list_parquet_files(tmp_path / "output")
    corrupt_files(files_before)
    deliver("landing_rows", lines[::2])
    streaming.stream_landing_router(session, inbox, output)
    (new_file,) = list_parquet_files(tmp_path / "output") - files_before
    assert new_file.parent.name == "route=users" and pq.read_table(new_file)[
        "line_id"
    ].to_pylist() == [3]


@pytest.mark.parametrize(
    "name", [n for n in streaming.__all__ if not n.startswith("stream_fact")]
)
def test_stream_without_input_returns_empty_table(spark, inbox, output, name):
    for table_name in SOURCE_TABLES:
        Path(inbox, table_name).mkdir(parents=True)
    assert getattr(streaming, name)(spark, inbox, output).isEmpty()


def test_file_with_old_modification_time_is_ingested(spark, inbox, deliver, output):
    deliver("notifications", [{"channel": "a"}])
    streaming.stream_daily_notification_funnel(spark, inbox, output)
    deliver("notifications", [{"channel": "a"}])
    os.utime(f"{inbox}/notifications/1.parquet", (1e9, 1e9))
    funnel_df = streaming.stream_daily_notification_funnel(spark, inbox, output)
    assert collect_sorted_tuples(funnel_df, "sent_count") == [(2,)]


def test_fact_batch_failing_before_commit_is_loaded_exactly_once(
    spark, inbox, deliver, output, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path / "in", users=[{}])
    run_stream = partial(
        streaming.stream_fact_daily_activity, spark, source_dir, inbox, output
    )
    deliver("daily_activity", [{"user_id": 1}])
    run_stream()
    deliver(
        "daily_activity",
        [{"activity_id": 2, "user_id": 1}, {"activity_id": 3, "user_id": 9}],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(Warehouse, "commit", lambda *_: 1 / 0)
        run_stream()
    assert collect_sorted_tuples(run_stream(), "activity_id") == [(1,), (2,)]
    assert collect_sorted_tuples(
        Warehouse(spark, output)[REJECTED_ACTIVITY].read(), "activity_id"
    ) == [(3,)]


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.table.name)
def test_resumed_fact_stream_shuffles_only_users_in_batch(
    spark, inbox, deliver, output, tmp_path, large, fact
):
    large_tables = dict.fromkeys(("users", "user_courses", "churn_labels"), [{}] * 5000)
    sources = Sources(spark, write_sources(tmp_path / "in", **large_tables))
    for row_id, user_id in enumerate((99_999, 7)):
        deliver(fact.source.name, [{fact.source.key: row_id, "user_id": user_id}])
        with shuffled_rows(spark) as shuffle_counts:
            loaded_df = stream_fact(sources, fact, inbox, output)
    assert (
        collect_sorted_tuples(loaded_df, fact.source.key, "user_id")[-1] == (1, 7)
        and 0 < sum(shuffle_counts) < 100
    )


@contextmanager
def kept_running(spark, job: Callable, streams: int = 1):
    """Run a streaming job in a background thread with a trigger interval.

    Yield a function that blocks until all available input is processed, and the job's future.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, every="1 second")
        while len(queries := spark.streams.active) < streams and not future.done():
            time.sleep(0.1)
        try:
            yield lambda: [
                query.processAllAvailable() for query in queries * streams
            ], future
        finally:
            queries[0].stop()
    assert not spark.streams.active


def test_stream_with_trigger_interval_keeps_running(spark, inbox, deliver, output):
    deliver("notifications", [{"channel": "a"}])
    job = partial(streaming.stream_daily_notification_funnel, spark, inbox, output)
    with kept_running(spark, job) as (process_available, future):
        process_available()
        assert collect_sorted_tuples(
            read_daily_funnel(spark.newSession(), output), "sent_count"
        ) == [(1,)]
        deliver("notifications", [{"channel": "a"}])
        process_available()
    assert collect_sorted_tuples(future.result(), "channel", "sent_count") == [("a", 2)]


def test_chained_streams_run_concurrently(spark, inbox, deliver, output):
    deliver("notifications", [{"user_id": 1, "clicked": True}])
    deliver("sessions", [])
    job = partial(streaming.stream_notification_conversions, spark, inbox, output)
    with kept_running(spark, job, streams=3) as (process_available, future):
        deliver("sessions", [{"session_id": 5, "user_id": 1}])
        process_available()
    assert collect_sorted_tuples(future.result(), "notification_id", "session_id") == [
        (1, 5)
    ]


def test_running_fact_stream_picks_up_new_users(
    spark, inbox, deliver, output, tmp_path
):
    source_dir = write_sources(tmp_path / "in", users=[{}])
    deliver("sessions", [{"session_id": 1, "user_id": 1}])
    job = partial(streaming.stream_fact_session, spark, source_dir, inbox, output)
    with kept_running(spark, job) as (process_available, future):
        process_available()
        write_sources(tmp_path / "in", users=[{}, {}])
        deliver("sessions", [{"session_id": 2, "user_id": 2}])
        process_available()
    assert collect_sorted_tuples(future.result(), "session_id", "user_id") == [
        (1, 1),
        (2, 2),
    ]


def test_stream_merges_spellings_across_batches_and_restarts(
    spark, empty, inbox, deliver, output
):
    for spellings in (["tip", "tip", "Tip ", None], ["TIP", "TIP", " tip"]):
        deliver(
            "notifications", [{"notification_type": spelling} for spelling in spellings]
        )
        sources = Sources(spark, empty)
        loaded_df = stream_fact(
            sources, NOTIFICATION_FACT, inbox, output, merge_spellings=True
        )
        simulate_crash_before_commit(output)
    types = collect_sorted_tuples(
        loaded_df, "notification_type_sk", "notification_type"
    )
    assert types == [(None, None), *[(1, "tip")] * 5, (2, " tip")]
