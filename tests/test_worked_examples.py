"""End-to-end job tests on small inputs with hand-computed results, covering boundaries, nulls and ties."""

import math
from datetime import date, datetime, timedelta

import pytest

from holdfast.plans import (
    engagement,
    exploration,
    models,
    quality,
    retention,
    warehouse,
)
from holdfast.policy import PREVIOUS_LOAD_AT, CURRENT_LOAD_AT
from tests.support import collect_sorted_tuples, write_sources

day = date.fromisoformat
at = datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_tuples(
        job(spark, write_sources(tmp_path, **tables))
    )


def make_signup_rows(*signup_dates: str) -> list[dict]:
    return [{"signup_date": day(text)} for text in signup_dates]


def make_activity_row(
    user_id: int | None, text: str, lessons: int | None = 1, **extra_fields
) -> dict:
    return {
        "user_id": user_id,
        "activity_date": day(text),
        "lessons_completed": lessons,
        **extra_fields,
    }


def test_cohort_retention(run):
    users = make_signup_rows("2025-07-31", "2025-08-01", "2025-08-02", "2025-08-31")
    activity = [
        *[make_activity_row(1, "2025-08-01")] * 2,
        make_activity_row(1, "2025-08-31"),
        make_activity_row(2, "2025-08-02", None),
        make_activity_row(2, "2025-08-31"),
        make_activity_row(3, "2025-08-03"),
        make_activity_row(4, "2025-09-01"),
        make_activity_row(None, "2025-08-02"),
    ]
    assert run(retention.cohort_retention, users=users, daily_activity=activity) == [
        (day("2025-07-01"), 1, 1, 1, 1.0),
        (day("2025-07-01"), 30, 1, 0, 0.0),
        (day("2025-08-01"), 1, 2, 1, 0.5),
        (day("2025-08-01"), 30, 1, 1, 1.0),
    ]


def test_monthly_cohort_matrix(run):
    users = make_signup_rows("2025-06-30", "2025-06-30", "2025-09-01")
    activity = [
        *[
            make_activity_row(1, text)
            for text in ("2025-06-30", "2025-08-01", "2025-08-31")
        ],
        *[make_activity_row(2, text) for text in ("2025-06-29", "2025-09-01")],
        make_activity_row(2, "2025-07-15", None),
        make_activity_row(None, "2025-07-15"),
    ]
    assert run(
        retention.monthly_cohort_matrix, users=users, daily_activity=activity
    ) == [
        (day("2025-06-01"), 0, 2, 1, 0.5),
        (day("2025-06-01"), 1, 2, 0, 0.0),
        (day("2025-06-01"), 2, 2, 1, 0.5),
    ]


def test_retention_survival_curve(run):
    # User 1 churns on the last day, at the same tenure at which user 2 is censored.
    users = make_signup_rows(
        "2025-07-31", "2025-07-31", "2025-07-01", "2025-08-01", "2025-09-01"
    )
    users += [{"signup_date": day("2025-08-31"), "plus_subscribed": True}]
    activity = [
        make_activity_row(2, "2025-08-01"),
        make_activity_row(3, "2025-07-10"),
        make_activity_row(3, "2025-09-01"),
    ]
    assert run(
        retention.retention_survival_curve, users=users, daily_activity=activity
    ) == [
        ("free", 30, 4, 0, 1, 1.0),
        ("free", 31, 3, 1, 1, pytest.approx(2 / 3)),
        ("free", 40, 1, 1, 0, 0.0),
        ("plus", 0, 1, 0, 1, 1.0),
    ]


def test_rolling_active_users(run):
    activity = [
        make_activity_row(1, "2023-08-03"),
        make_activity_row(2, "2023-08-26"),
        make_activity_row(3, "2023-08-31"),
    ]
    activity += [
        *[make_activity_row(3, "2023-09-01")] * 2,
        make_activity_row(None, "2023-09-01"),
    ]
    rows = run(engagement.rolling_active_users, daily_activity=activity)
    assert len(rows) == 731
    assert [rows[i] for i in (0, 1, 6, 7, 29, 30)] == [
        (day("2023-09-01"), 1, 2, 3, 1 / 3),
        (day("2023-09-02"), 0, 1, 2, 0.0),
        (day("2023-09-07"), 0, 1, 2, 0.0),
        (day("2023-09-08"), 0, 0, 2, 0.0),
        (day("2023-09-30"), 0, 0, 1, 0.0),
        (day("2023-10-01"), 0, 0, 0, None),
    ]


def test_star_engagement_rollup(run):
    # 31 March 2024 is a Sunday and the last day of its quarter.
    activity = [
        *[make_activity_row(1, "2024-03-31", 2, xp_gained=5)] * 2,
        make_activity_row(2, "2024-04-01", 1),
        make_activity_row(3, "2024-04-01", None),
        make_activity_row(9, "2024-04-01"),
    ]
    users = [{"device_type": "ios"}, {"device_type": "iOS"}, {}]
    rows = run(engagement.star_engagement_rollup, users=users, daily_activity=activity)
    march = {"IOS": (2, 2, 1, 4, 10), "all": (2, 2, 1, 4, 10)}
    april = {"IOS": (1, 0, 1, 1, 0), "all": (2, 0, 1, 1, 0), "unknown": (1, 0, 0, 0, 0)}
    year = {
        "IOS": (3, 2, 2, 5, 10),
        "all": (4, 2, 2, 5, 10),
        "unknown": (1, 0, 0, 0, 0),
    }
    periods = {"2024-03": march, "2024-Q1": march, "2024-04": april, "2024-Q2": april}
    assert rows == sorted(
        (period, device, *metrics)
        for period, metrics_by_device in (periods | {"2024": year, "all": year}).items()
        for device, metrics in metrics_by_device.items()
    )


def test_late_arrival_audit(run):
    # Exactly 99% of sessions arrive at most one day late, compared with 98% of notifications.
    event_time = at("2025-01-31 23:59:59")
    delays = [timedelta(-3)] * 98 + [timedelta(seconds=1), timedelta(9)]
    sessions = [
        {"session_start": event_time, "arrived_at": event_time + delay}
        for delay in delays
    ]
    notifications = [
        {"sent_date": event_time, "arrived_at": event_time + delay}
        for delay in delays[50:]
    ]
    activity = [make_activity_row(None, "2025-02-01", arrived_at=event_time)]
    rows = run(
        quality.late_arrival_audit,
        sessions=sessions,
        notifications=notifications,
        daily_activity=activity,
    )
    assert rows == [
        ("daily_activity", 202502, 1, 0, 0, 0),
        ("notifications", 202501, 50, 2, 9, 9),
        ("sessions", 202501, 100, 2, 9, 1),
    ]


def test_language_pair_engagement(run):
    language_pairs = [(1, 2), (1, 2), (9, 1), (None, 1)]
    enrolments = [(1, 1), (1, 2), (2, 1), (3, 1), (None, 2), (1, 4)]
    sessions = [(1, 60.0), (2, 80.0), (5, math.nan), (6, 50.0), (None, 50.0)]
    rows = run(
        engagement.language_pair_engagement,
        languages=[{"language_name": "a"}, {"language_name": "b"}],
        courses=[
            {"target_language_id": target_id, "base_language_id": base_id}
            for target_id, base_id in language_pairs
        ],
        user_courses=[
            {"user_id": user_id, "course_id": course_id}
            for user_id, course_id in enrolments
        ],
        sessions=[
            {"user_course_id": enrolment_id, "accuracy_percentage": accuracy}
            for enrolment_id, accuracy in sessions
        ],
        churn_labels=[{"churn_flag": flag} for flag in (True, False, None)],
    )
    assert rows == [
        (1, 2, "a", "b", 5, 3, 0.5, 3, 70.0),
        (9, 1, None, "a", 0, 0, None, 0, None),
    ]


def test_load_dim_course(run):
    # Course 5 is deleted from the source before its target language arrives. Course 6 has its
    # difficulty set to null and still references a deleted language. Course 1 is loaded last,
    # so it gets the highest surrogate key.
    snapshot_fields = {"snapshot_at": PREVIOUS_LOAD_AT}
    language_ids = {"target_language_id": 2, "base_language_id": 1}
    course_snapshots = [
        {
            "course_id": course_id,
            "difficulty_level": 3,
            **language_ids,
            **snapshot_fields,
        }
        for course_id in (5, 6, 6)
    ]
    rows = run(
        warehouse.load_dim_course,
        language_snapshots=[{"language_id": 1, **snapshot_fields}],
        languages=[{"language_id": 2}],
        course_snapshots=course_snapshots,
        courses=[{"course_id": 6, **language_ids}, {"course_id": 1}],
    )
    assert [row[:5] for row in rows] == [
        (1, 3, None, None, None),
        (5, 1, None, 1, 3),
        (6, 2, 2, 1, None),
    ]


def test_first_course_attribution(run):
    enrolments = [
        {"user_id": 1, "course_id": None, "start_date": day("2025-06-01")},
        {"user_id": 1, "course_id": 7, "start_date": day("2024-01-01")},
        *[{"user_id": 2, "course_id": course_id} for course_id in (9, 8)],
        {"user_id": None, "course_id": 7},
    ]
    sessions = [
        {"user_id": user_id, "user_course_id": 2} for user_id in (1, 2, 3, None)
    ]
    assert run(
        engagement.first_course_attribution, user_courses=enrolments, sessions=sessions
    ) == [
        (1, 1, 1, None),
        (2, 2, 3, 9),
        (3, 3, None, None),
        (4, None, None, None),
    ]


def test_course_language_pairs(run):
    # As targets, the six base languages have five pairs each and all other languages have six,
    # so pair 100 is the fourth pair for target language 18.
    languages = [
        {"language_id": language_id, "language_name": "same"}
        for language_id in range(30, 0, -1)
    ]
    pairs = run(engagement.course_language_pairs, languages=languages)
    assert len(pairs) == 100
    assert [pairs[i] for i in (0, 29, 30, 99)] == [
        (1, 2, 1, "same", "same"),
        (6, 5, 30, "same", "same"),
        (7, 1, 31, "same", "same"),
        (18, 4, 100, "same", "same"),
    ]
    assert run(engagement.course_language_pairs, languages=languages[:1]) == []


def test_timestamp_profile(run):
    # Use microsecond offsets from a pre-epoch timestamp to detect rounding toward zero.
    base_time = at("1969-12-31 22:59:59.999998")

    def make_timestamps(*offsets: int) -> list[datetime]:
        return [base_time + timedelta(microseconds=offset) for offset in offsets]

    sessions = [
        {"session_start": start, "arrived_at": base_time}
        for start in make_timestamps(0, 3, 3, 9)
    ]
    stats_by_column = {
        row[:2]: row[2:]
        for row in run(exploration.timestamp_profile, sessions=sessions)
    }
    assert stats_by_column.pop(("sessions", "session_start")) == (
        4,
        *make_timestamps(3, 0, 2, 3, 4, 9),
    )
    assert stats_by_column.pop(("sessions", "arrived_at")) == (4, *[base_time] * 6)
    assert list(stats_by_column.values()) == [(0, *[None] * 6)] * 4


def test_notification_trial_readout(run):
    # Activity three days after the trial counts as a success; activity on the trial date or
    # four days after it does not.
    trials = [
        *[(1, "2025-08-01", False)] * 2,
        (1, "2025-08-04", True),
        (2, "2025-08-01", False),
        (2, "2025-08-28", True),
        (2, "2025-08-29", False),
        (2, "2025-08-03", None),
        (9, "2025-08-01", False),
    ]
    rows = run(
        models.notification_trial_readout,
        users=[{"plus_subscribed": True}, {}],
        daily_activity=[
            make_activity_row(1, "2025-08-04"),
            make_activity_row(2, "2025-08-05"),
            make_activity_row(2, "2025-08-31"),
        ],
        notification_trials=[
            {"user_id": user_id, "trial_date": day(text), "held_out": held_out}
            for user_id, text, held_out in trials
        ],
    )
    assert rows == [
        ("all", 2, 2, 2, 0.5, 0.5, 0.0, 0.0, pytest.approx(math.sqrt(0.5))),
        ("free", 1, 1, 1, 0.0, 1.0, -1.0, -1.0, None),
        ("plus", 1, 1, 1, 1.0, 0.0, 1.0, None, None),
    ]


def make_notification_row(user_id: int | None, text: str, **extra_fields) -> dict:
    return {"user_id": user_id, "sent_date": at(text), **extra_fields}


def make_session_row(user_id: int | None, text: str, **extra_fields) -> dict:
    return {"user_id": user_id, "session_start": at(text), **extra_fields}


def test_attributes_session_to_latest_notification_within_one_day(run):
    notifications = [
        *[
            make_notification_row(1, "2025-03-01 09:00", channel=channel)
            for channel in ("push", "email")
        ],
        make_notification_row(1, "2025-03-01 08:00"),
        make_notification_row(None, "2025-03-01 09:00"),
    ]
    start_times = [
        "03-01 09:00",
        "03-01 08:59:59.9",
        "03-02 09:00",
        "03-02 09:00:00.000001",
        "03-01",
    ]
    sessions = [
        *[make_session_row(1, f"2025-{start}") for start in start_times],
        make_session_row(None, "2025-03-01 10:00"),
    ]
    assert run(
        engagement.notification_session_attribution,
        notifications=notifications,
        sessions=sessions,
    ) == [
        (1, 1, 2, None, "email", 0),
        (2, 1, 3, None, None, 3599),
        (3, 1, 2, None, "email", 86400),
    ]


def test_joins_user_profile_as_of_session_start(run):
    march = at("2025-03-01 12:00")
    june = PREVIOUS_LOAD_AT
    snapshots = [
        *[
            {
                "user_id": 1,
                "snapshot_at": march,
                "country": "Peru",
                "plus_subscribed": True,
            }
        ]
        * 2,
        {"user_id": 1, "snapshot_at": june, "device_type": "web"},
    ]
    start_times = ["2025-03-01 11:59:59", "2025-03-01 12:00", "2025-07-01"]
    sessions = [
        *[make_session_row(1, start) for start in start_times],
        make_session_row(None, "2025-07-01"),
    ]
    rows = run(
        warehouse.sessions_with_profile_at_start,
        user_snapshots=snapshots,
        sessions=sessions,
    )
    assert rows == [
        (1, 1, None, None, None, None),
        (2, 1, march, "Peru", None, True),
        (3, 1, june, None, "web", None),
        (4, None, None, None, None, None),
    ]


def test_reconciliation_flags_days_with_activity_session_mismatch(run):
    activity = [
        *[make_activity_row(1, "2025-03-01", lessons) for lessons in (0, 1)],
        *[make_activity_row(1, "2025-03-03", lessons) for lessons in (0, None)],
        make_activity_row(1, "2025-03-04"),
        make_activity_row(1, "2025-03-05", 0),
        make_activity_row(None, "2025-03-06"),
    ]
    start_times = ["2025-03-02", "2025-03-02 23:59:59", "2025-03-03", "2025-03-04"]
    sessions = [make_session_row(1, start) for start in start_times]
    rows = run(
        quality.activity_session_reconciliation,
        daily_activity=activity,
        sessions=sessions,
    )
    assert rows == [
        (1, day("2025-03-01"), "no_sessions", 2, 0),
        (1, day("2025-03-02"), "no_report", 0, 2),
        (1, day("2025-03-03"), "no_lessons", 2, 1),
    ]


def test_churn_label_audit_flags_labels_inconsistent_with_activity(run):
    last_active_dates = [
        "2025-08-01",
        "2025-07-31",
        "2025-08-01",
        "2025-06-30",
        "2025-09-01",
    ]
    assert run(
        retention.churn_label_audit,
        users=make_signup_rows(*["2025-07-01"] * 4, "2025-09-01"),
        daily_activity=[
            make_activity_row(user_id, text)
            for user_id, text in enumerate(last_active_dates, start=1)
        ],
        churn_labels=[{"churn_flag": flag} for flag in (True, False, False, None)],
    ) == [
        (1, "false_churn", True, False, 30),
        (2, "missed_churn", False, True, 31),
        (4, "null_flag", None, True, 61),
        (5, "no_label", None, False, -1),
    ]


def test_streak_is_at_risk_without_lesson_today(run):
    days_by_user = {1: [27, 29, 30, 30], 2: [30, 31], 3: [30], 4: [29], 9: [30]}
    activity = [
        make_activity_row(user_id, f"2025-08-{day_of_month}")
        for user_id, days in days_by_user.items()
        for day_of_month in days
    ]
    assert run(
        retention.streaks_at_risk,
        users=make_signup_rows(*["2025-08-30"] * 4),
        daily_activity=[*activity, make_activity_row(3, "2025-08-31", 0)],
        notifications=[
            make_notification_row(1, "2025-08-31"),
            make_notification_row(1, "2025-09-01"),
            make_notification_row(3, "2025-09-01"),
        ],
    ) == [(1, 2, at("2025-08-31"), True), (3, 1, None, False)]


def test_engagement_by_churn_reason(run):
    label_values = [
        (True, None, 3),
        (True, None, None),
        (True, "", None),
        (None, "price", 1),
    ]
    columns = ("churn_flag", "churn_reason_category", "reactivation_attempts")
    activity = [
        make_activity_row(
            1, "2025-03-01", 3, xp_gained=10, time_spent_minutes=5.0, streak_days=4
        ),
        make_activity_row(1, "2025-03-01", None, time_spent_minutes=math.nan),
        make_activity_row(4, "2025-03-01"),
    ]
    assert run(
        exploration.engagement_by_churn_reason,
        churn_labels=[dict(zip(columns, values)) for values in label_values],
        daily_activity=activity,
    ) == [
        (True, "", 1, None, 0.0, 0.0, 0.0, None),
        (True, "(none)", 2, 3.0, 1.5, 5.0, 2.5, 4.0),
    ]


def test_notification_funnel(run):
    channel_values = [
        ("a", True, True),
        ("a", False, True),
        ("a", None, False),
        ("A", None, None),
    ]
    channel_rows = [
        dict(zip(("channel", "opened", "clicked"), values)) for values in channel_values
    ]
    empty_type_row = {"notification_type": "", "opened": False}
    assert run(
        engagement.notification_funnel, notifications=[*channel_rows, empty_type_row]
    ) == [
        ("channel", "A", 1, 0, 0, None, None, None),
        ("channel", "a", 3, 1, 2, 0.5, pytest.approx(2 / 3), 2.0),
        ("notification_type", "", 1, 0, 0, 0.0, None, None),
    ]


@pytest.mark.parametrize(("free_days", "lift"), [(20, 0.5), (0, None)])
def test_premium_retention_lift(run, free_days, lift):
    user_values = [
        (True, 20),
        (True, 40),
        (True, None),
        (False, free_days),
        (None, 900),
    ]
    assert run(
        exploration.premium_retention_lift,
        users=[{"plus_subscribed": is_plus} for is_plus, _ in user_values],
        churn_labels=[{"retention_days": days} for _, days in user_values],
    ) == [(2, 1, 30.0, free_days, lift)]


def test_published_facts_retain_subscription_plan_as_of_load_time(run):
    first_batch = {"arrived_at": PREVIOUS_LOAD_AT}
    second_batch = {"arrived_at": CURRENT_LOAD_AT}
    assert run(
        warehouse.warehouse_publish,
        user_snapshots=[{"user_id": 1, "snapshot_at": PREVIOUS_LOAD_AT}],
        users=[{"plus_subscribed": True}],
        daily_activity=[
            make_activity_row(1, "2025-06-01", **second_batch),
            make_activity_row(9, "2025-05-01", **first_batch),
        ],
        sessions=[
            make_session_row(1, "2025-05-31", **first_batch),
            make_session_row(1, "2025-06-01 11:59", **second_batch),
        ],
        notifications=[make_notification_row(9, "2019-01-01", **first_batch)],
    ) == [
        (1, 0, "unknown", 0, 0, 1, 0),
        (1, 202505, "free", 0, 1, 0, 1),
        (2, 0, "unknown", 0, 0, 1, 0),
        (2, 202505, "free", 0, 1, 0, 1),
        (2, 202506, "plus", 1, 0, 0, 1),
    ]
