"""Ingestion tests using synthetic messages, most of which are intentionally invalid."""

import json
from datetime import date, datetime

import pytest

from holdfast.plans import ingest
from holdfast.plans.ingest.landing import LandingStore
from holdfast.plans.ingest.payloads import clean_values, with_parsed_payloads
from holdfast.plans.ingest.reload import guarded_reload
from holdfast.schemas import USERS
from holdfast.session import ALLOW_DUPLICATE_JSON_KEYS_CONF
from holdfast.sources import Table
from holdfast.sources.jdbc import SETTING_PREFIX, Database
from tests.support import (
    create_arrow_table,
    create_df,
    collect_sorted_tuples,
    write_sources,
)

RECEIVED_AT = datetime(2025, 9, 2, 8)
SIGNUP_PAYLOAD = {"signup_date": "2025-09-01"}
SESSION_PAYLOAD = {"session_start": "2025-09-01 10:00:00"}

# (target table, user ID, payload, expected outcome)
LINES = [
    ("users", 2, SIGNUP_PAYLOAD | {"age": 17.9}, "age_range"),
    ("users", 2, SIGNUP_PAYLOAD | {"age": 100.9, "plus_subscribed": None}, "loaded"),
    ("users", 2, SIGNUP_PAYLOAD, "duplicate_key"),
    ("users", 1, SIGNUP_PAYLOAD, "duplicate_key"),
    (
        "users",
        3,
        SIGNUP_PAYLOAD | {"gender": "\U0001f600" * 20, "extra": {"age": "x"}},
        "loaded",
    ),
    ("users", 4, SIGNUP_PAYLOAD | {"gender": "x" * 20 + " ", "age": 5}, "too_long"),
    ("users", None, SIGNUP_PAYLOAD | {"gender": "x" * 21}, "missing_required"),
    ("users", None, {"signup_date": "0000-01-01"}, "bad_type"),
    (
        "sessions",
        None,
        SESSION_PAYLOAD | {"hearts_lost": -2.7, "gems_earned": None},
        "loaded",
    ),
    ("sessions", 1, SESSION_PAYLOAD | {"hearts_lost": "2"}, "bad_type"),
    ("sessions", 1, SESSION_PAYLOAD | {"user_course_id": 2**63}, "bad_type"),
    ("sessions", 1, SESSION_PAYLOAD | {"accuracy_percentage": 10**400}, "bad_type"),
    ("sessions", 1, {"session_start": "2025-09-01 24:00:00"}, "bad_type"),
    ("sessions", 1, {"Session_Start": "2025-09-01 10:00:00"}, "missing_required"),
    ("sessions", 1, [SESSION_PAYLOAD], "malformed"),
    ("Sessions", 1, SESSION_PAYLOAD, "unknown_table"),
    (None, 1, SESSION_PAYLOAD, "unknown_table"),
]
EXPECTED_OUTCOMES = [
    (i, target, outcome) for i, (target, _, _, outcome) in enumerate(LINES)
]


@pytest.fixture
def feed(tmp_path):
    landing_rows = [
        {
            "line_id": i,
            "user_id": user_id,
            "target_table": target,
            "received_at": RECEIVED_AT,
            "payload": json.dumps(payload),
        }
        for i, (target, user_id, payload, _) in enumerate(LINES)
    ]
    return write_sources(
        tmp_path,
        landing_rows=landing_rows * 2,
        users=[{}],
        sessions=[{"session_id": 70}],
    )


def test_ingest_recovers_from_failed_write_and_is_idempotent(
    spark, feed, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    original_append = Table.append

    def fail_on_quarantine_append(table, df):
        if table.path.endswith("quarantine"):
            raise OSError("disk full")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_on_quarantine_append)
        ingest.source_tables_ingest(spark, feed, output_dir)
    for _ in range(2):
        assert (
            collect_sorted_tuples(ingest.source_tables_ingest(spark, feed, output_dir))
            == EXPECTED_OUTCOMES
        )

    store = LandingStore(spark, output_dir)
    users = collect_sorted_tuples(
        store.tables["users"].read(), "user_id", "signup_date", "age", "plus_subscribed"
    )
    assert users[1:] == [
        (2, date(2025, 9, 1), 100, None),
        (3, date(2025, 9, 1), None, False),
    ]
    columns = (
        "session_id",
        "exercises_completed",
        "hearts_lost",
        "gems_earned",
        "arrived_at",
    )
    assert collect_sorted_tuples(store.tables["sessions"].read(), *columns)[1:] == [
        (71, 0, -2, None, RECEIVED_AT)
    ]
    rejected_rows = [
        (i, json.dumps(line[2])) for i, line in enumerate(LINES) if line[3] != "loaded"
    ]
    assert (
        collect_sorted_tuples(store.quarantine.read(), "line_id", "payload")
        == rejected_rows
    )


def test_parsing_accepts_only_a_single_valid_json_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": "}"}]}\t']
    malformed = [
        None,
        "",
        "[]",
        "null",
        '{"a": 1',
        "{} {}",
        "{},{}",
        "{}]",
        "{},0]",
        "{} x",
        '{"a": NaN}',
    ]
    parsed_df = with_parsed_payloads(
        create_df(spark, [(text,) for text in valid + malformed], "payload string")
    )
    assert collect_sorted_tuples(
        parsed_df.filter("document IS NOT NULL"), "payload"
    ) == [(text,) for text in sorted(valid)]


def test_parsing_requires_duplicate_keys_conf_and_does_not_modify_it(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "false")
    with pytest.raises(ValueError, match=ALLOW_DUPLICATE_JSON_KEYS_CONF):
        with_parsed_payloads(session.sql("SELECT '{}' AS payload"))
    assert session.conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF) == "false"


def test_parsing_accepts_objects_below_and_above_max_nesting_depth(spark):
    payloads = [
        ('{"x":' + "[" * depth + "]" * depth + "}",) for depth in range(995, 1005)
    ]
    parsed_df = with_parsed_payloads(create_df(spark, payloads, "payload string"))
    assert parsed_df.filter("document IS NOT NULL").count() == len(payloads)


def test_clean_values_rounds_half_to_even_and_is_idempotent(spark):
    rows = [
        (28.5, "é" * 60, 101.0),
        (29.5, "", 3.0),
        (1e300, None, None),
        (None, " a ", 75.5),
    ]
    cleaned_df = clean_values(
        create_df(spark, rows, "age double, country string, accuracy_percentage double")
    )
    expected = [
        (None, " a ", 75.5),
        (28, "é" * 49, 100.0),
        (30, "", 50.0),
        (100, None, None),
    ]
    assert (
        collect_sorted_tuples(cleaned_df)
        == collect_sorted_tuples(clean_values(cleaned_df))
        == expected
    )


def test_guarded_reload_appends_all_rows_or_none(spark, tmp_path):
    def create_users_df(*user_ids):
        return spark.createDataFrame(
            create_arrow_table(USERS, [{"user_id": i} for i in user_ids]), USERS.schema
        )

    target = Table.of(spark, str(tmp_path), USERS)
    assert guarded_reload(target, create_users_df(1), "user_id", 3) == (
        "appended",
        0,
        1,
    )
    assert guarded_reload(target, create_users_df(1, 2, 3), "user_id", 3) == (
        "refused",
        1,
        1,
    )
    assert guarded_reload(target, create_users_df(2, 3, 4), "user_id", 3) == (
        "appended",
        1,
        4,
    )
    assert guarded_reload(target, create_users_df(5), "user_id", 3) == ("skipped", 4, 4)


def test_database_reads_session_conf_and_hides_credentials_in_repr(spark):
    session = spark.newSession()
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(session)
    # Dummy settings; no connection is opened.
    settings = {"url": "jdbc:example:app", "password": "not-real", "connections": "3"}
    for name, value in settings.items():
        session.conf.set(SETTING_PREFIX + name, value)
    database = Database.from_settings(session)
    assert database.options == {"url": "jdbc:example:app", "password": "not-real"}
    assert database.connections == 3
    assert "not-real" not in repr(database) and "jdbc:example" not in repr(database)


DEEPLY_NESTED_JSON = '[{"a": "]}\\\\\\"", "b": ' * 3000 + "1" + "}]" * 3000


@pytest.mark.parametrize(
    "extra",
    ['"x": 1, "x": {"y": [{"z": 1, "z": 2}]}', f'"x": {DEEPLY_NESTED_JSON}'],
    ids=["repeated", "deep"],
)
def test_duplicate_keys_and_deeply_nested_unknown_fields_do_not_drop_rows(
    spark, tmp_path, extra
):
    activity_payload = (
        f'{{"xp_gained": 1, {extra}, "activity_date": "2025-08-01", "xp_gained": 2}}'
    )
    payloads = [
        ("daily_activity", activity_payload),
        ("users", f'{{"signup_date": "2025-09-01", {extra}, "age": 7}}'),
        ("users", f'{{"age": 7, {extra.replace("1", "1 1")}}}'),
    ]
    landing_rows = [
        {"user_id": 1, "target_table": table, "payload": text}
        for table, text in payloads
    ]
    source_dir = write_sources(tmp_path, landing_rows=landing_rows)

    def run_job(job, *columns):
        session = spark.newSession()
        session.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "false")
        return collect_sorted_tuples(job(session, source_dir), "line_id", *columns)

    assert run_job(ingest.conform_landed_activity, "xp_gained") == [(1, 2)]
    assert run_job(ingest.landed_user_violations, "rule_name") == [(2, "range")]
    assert run_job(ingest.clean_landed_values, "age") == [(1, None), (2, 18)]
    expected_outcomes = [(1, "loaded"), (2, "age_range"), (3, "malformed")]
    assert run_job(ingest.source_tables_ingest, "outcome") == expected_outcomes
