"""Small synthetic source tables that cover the edge cases the schemas allow.

Values are drawn from short lists, so ties, duplicates and boundary values are common. User 1 is a
hot key with a third of all events.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from holdfast.policy import CUTOFF_DATE, PREVIOUS_LOAD_AT

USER_IDS = [*range(1, 41), -7, 0, 2**62]
SNAPSHOT_TIMES = [datetime(2025, 3, 1, 12), PREVIOUS_LOAD_AT]

FLAGS = [True, True, False, False, False, None]
SPECIAL_DOUBLES = [None, math.nan, math.inf, -math.inf]
# The two spellings of café differ only in Unicode normalization form.
TEXTS = ["Home", "home", "Home ", "", "café", "café", "a|b", "\U0001f600", "￠", None]
CLOCK_TIMES = [
    time(0),
    time(2, 30),
    time(11, 59, 59, 999999),
    time(12),
    time(12, 0, 0, 1),
    time(13),
    time(23, 59, 59, 500000),
]
# Date ranges around a DST transition, the previous load and the cutoff, plus a few outliers.
DAYS = [
    *[date(2025, 3, 7) + timedelta(n) for n in range(5)],
    *[date(2025, 5, 28) + timedelta(n) for n in range(16)],
    *[date(2025, 7, 29) + timedelta(n) for n in range(5)],
    *[CUTOFF_DATE + timedelta(n) for n in range(-4, 3)],
    date(2019, 1, 1),
    date(2023, 8, 20),
    date(2024, 2, 29),
    date(2024, 8, 31),
    date(2024, 9, 1),
    date(2025, 4, 11),
    date(2025, 6, 30),
]

# Deliberately invalid or borderline JSON, as field values and as whole payloads.
EDGE_CASE_JSON_VALUES = [
    "null",
    '"12"',
    '""',
    "true",
    "[1]",
    '{"a": 1}',
    "17.5",
    "18.5",
    "100.9",
    "101",
    "-0.5",
    "1e2",
    "2147483648",
    "1e30",
    '"2025-02-30"',
    '"2025-9-1"',
    '"2025-09-01 "',
    '"2025-09-01\\n"',
    '"2025-09-01T10:00:00"',
    '"2025-09-01 25:00:00"',
    json.dumps("\U0001f600" * 20),
    json.dumps("\U0001f600" * 50, ensure_ascii=False),
    json.dumps("x" * 50 + " "),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"age": 3',
    "{} {}",
    '{"a": 1} x',
    "{},{}",
    "{}]",
    "{'a': 1}",
]
VALID_PAYLOADS = {
    "users": {
        "signup_date": "2025-09-01",
        "age": 30,
        "gender": "x",
        "country": "y",
        "plus_subscribed": True,
    },
    "daily_activity": {
        "activity_date": "2025-09-02",
        "xp_gained": 5,
        "time_spent_minutes": 1.5,
        "plus_active": True,
    },
    "sessions": {
        "session_start": "2025-03-09 02:30:00",
        "user_course_id": 4,
        "accuracy_percentage": 70.5,
    },
    "notifications": {
        "sent_date": "2025-09-03 10:00:00",
        "opened": True,
        "channel": "mail",
    },
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_user_id() -> int | None:
        return 1 if rng.random() < 1 / 3 else choice([*USER_IDS, 998, 999, None])

    def random_timestamp() -> datetime:
        return datetime.combine(choice(DAYS), choice(CLOCK_TIMES))

    def random_arrival_time(event_time: datetime) -> datetime:
        return choice(
            [
                event_time,
                event_time,
                event_time + timedelta(choice([-2, 1, 40])),
                PREVIOUS_LOAD_AT,
            ]
        )

    def make_user(user_id: int) -> dict:
        return {
            "user_id": user_id,
            "signup_date": choice(DAYS),
            "age": choice([None, 17, 18, 24, 25, 39, 40, 100, 101]),
            "gender": choice(["f", "m", "", "x" * 21, None]),
            "country": choice([*TEXTS, *"ABCDEFGHIJKLMNOP"]),
            "device_type": choice([*TEXTS, "all", "unknown"]),
            "referral_source": choice([None, ""]),
            "learning_motivation": choice(["job", "Job", "fun", None]),
            "email_verified": choice(FLAGS),
            "plus_subscribed": choice(FLAGS),
        }

    def make_language(language_id: int) -> dict:
        return {
            "language_id": language_id,
            "language_name": choice(["Aa", "aa", "Bb"]),
            "popularity_score": choice([None, -9999.0, 0.5]),
            "script_type": choice([None, ""]),
            "native_speakers_millions": choice([None, -9999]),
        }

    def make_course(course_id: int) -> dict:
        return {
            "course_id": course_id,
            "target_language_id": choice([None, 99, *range(1, 10)]),
            "base_language_id": choice([None, 1, 2]),
            "difficulty_level": choice([None, 1, 5]),
            "avg_completion_time_days": choice([*SPECIAL_DOUBLES, 0.1]),
        }

    def generate_with_snapshots(make_row, ids) -> tuple[list[dict], list[dict]]:
        """Generate a table and its earlier snapshots, with inserts, small updates and deletes."""
        current_rows, snapshot_rows = [], []
        for row_id in ids:
            row = make_row(row_id)
            for snapshot_at in SNAPSHOT_TIMES:
                snapshot_row = {**row, "snapshot_at": snapshot_at}
                if "signup_date" in snapshot_row and rng.random() < 0.2:
                    snapshot_row["signup_date"] = None
                snapshot_rows += [snapshot_row] * choice([0, 1, 1, 2])
                row = row | dict(rng.sample(list(make_row(row_id).items()), 1))
            current_rows += [row] * (1 if row_id == 1 else choice([0, 1, 1, 1, 1]))
        return current_rows, snapshot_rows

    def make_activity() -> dict:
        event_time = random_timestamp()
        return {
            "user_id": random_user_id(),
            "activity_date": event_time.date(),
            "lessons_completed": choice([None, -1, 0, 1, 1, 2, 2, 3, 40]),
            "xp_gained": choice([None, -5, 0, 10, 35, 2**31 - 1]),
            "time_spent_minutes": choice([*SPECIAL_DOUBLES, 0.0, -0.0, 2.5, 61.25]),
            "streak_days": choice([None, 0, 9]),
            "daily_goal_met": choice(FLAGS),
            "leaderboard_rank": choice([None, 1]),
            "plus_active": choice(FLAGS),
            "arrived_at": random_arrival_time(event_time),
        }

    def make_session() -> dict:
        start = random_timestamp()
        duration = choice([None, -90, 0, 0.000001, 300, 450.25, 7200])
        return {
            "user_id": random_user_id(),
            "user_course_id": choice([None, 999, *range(1, 30)]),
            "session_start": start,
            "session_end": (
                None if duration is None else start + timedelta(seconds=duration)
            ),
            "exercises_completed": choice([None, 0, 7, 12, 20]),
            "accuracy_percentage": choice(
                [*SPECIAL_DOUBLES, 50.0, 100.0, *[rng.uniform(50, 100)] * 8]
            ),
            "skill_practiced": choice(TEXTS),
            "arrived_at": random_arrival_time(start),
        }

    def make_notification() -> dict:
        sent_at = random_timestamp()
        return {
            "user_id": random_user_id(),
            "sent_date": sent_at,
            "notification_type": choice([*TEXTS, f"campaign {sent_at:%Y%m}"]),
            "opened": choice(FLAGS),
            "clicked": choice(FLAGS),
            "response_time_seconds": choice([None, 10, 3600]),
            "channel": choice(["mail", "Mail", "", None]),
            "arrived_at": random_arrival_time(sent_at),
        }

    def make_enrolment() -> dict:
        return {
            "user_id": random_user_id(),
            "course_id": choice([None, 99, 1, 1, 1, *range(1, 13)]),
            "start_date": choice(DAYS),
            "total_xp": choice([None, 2_000_000_000]),
        }

    def make_churn_label(user_id: int) -> dict:
        return {
            "user_id": user_id,
            "churn_flag": choice(FLAGS),
            "churn_date": choice([None, choice(DAYS), choice(DAYS)]),
            "last_active_date": choice([None, *DAYS]),
            "churn_reason_category": choice([None, "(none)", "", "busy"]),
            "retention_days": choice([None, -3, 0, 30, 31, 31, 200, 400]),
            "reactivation_attempts": choice([None, 0, 3]),
        }

    def make_landing_row(line_id: int) -> dict:
        target = choice(list(VALID_PAYLOADS))
        fields = {
            name: json.dumps(value) for name, value in VALID_PAYLOADS[target].items()
        }
        field_to_corrupt = choice(list(fields))
        random_draw = rng.random()
        if random_draw < 0.6:
            fields[field_to_corrupt] = choice(EDGE_CASE_JSON_VALUES)
        elif random_draw < 0.75:
            fields[field_to_corrupt.upper()] = fields.pop(field_to_corrupt)
        payload = (
            " {"
            + ", ".join(f'"{name}": {value}' for name, value in fields.items())
            + "}\n"
        )
        return {
            "line_id": line_id,
            "user_id": choice([random_user_id(), 500, 501, 1000 + line_id]),
            "target_table": choice([None, target.title(), *[target] * 20]),
            "received_at": datetime(2025, 9, 1) + timedelta(minutes=20 * line_id),
            "payload": choice(MALFORMED_PAYLOADS) if rng.random() < 0.1 else payload,
        }

    users, user_snapshots = generate_with_snapshots(make_user, USER_IDS)
    languages, language_snapshots = generate_with_snapshots(make_language, range(1, 26))
    courses, course_snapshots = generate_with_snapshots(make_course, range(1, 21))
    tables = {
        "users": users,
        "user_snapshots": user_snapshots,
        "languages": languages,
        "language_snapshots": language_snapshots,
        "courses": courses,
        "course_snapshots": course_snapshots,
        "daily_activity": [make_activity() for _ in range(1200)],
        "sessions": [make_session() for _ in range(900)],
        "notifications": [make_notification() for _ in range(700)],
        "user_courses": [make_enrolment() for _ in range(50)],
        "churn_labels": [
            make_churn_label(user_id)
            for user_id in (*USER_IDS, 999)
            if rng.random() < 0.9
        ],
        "landing_rows": [
            row
            for n in range(900)
            for row in [make_landing_row(n)] * choice([1, 1, 1, 3])
        ],
    }
    _, enrolment_snapshots = generate_with_snapshots(
        lambda n: {"user_course_id": n, **make_enrolment()}, range(1, 55)
    )
    _, label_snapshots = generate_with_snapshots(make_churn_label, USER_IDS)
    trials = [
        {"user_id": user_id, "trial_date": day, "held_out": choice(FLAGS)}
        for user_id in (*USER_IDS, 999)
        for day in rng.sample(DAYS, 12)
    ]
    return tables | {
        "user_course_snapshots": enrolment_snapshots,
        "churn_label_snapshots": label_snapshots,
        "notification_trials": trials + trials[::7],
    }
