import math
from datetime import datetime

import pytest

from holdfast.operators.constraints import ConstraintError
from holdfast.plans.quality import (
    category_spelling_merge,
    clean_source_tables,
    cleaning,
)
from holdfast.plans.quality.categories import normalise_spellings
from holdfast.schemas import COURSES, SESSIONS
from holdfast.sources import Sources
from tests.support import (
    create_arrow_table,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_sources,
)


@pytest.fixture
def faulty(tmp_path):
    """Write sources where course 2 references a missing language, cascading to enrolment 2 and session 2."""
    return write_sources(
        tmp_path / "in",
        languages=[{}],
        courses=[
            {"target_language_id": 1},
            {"target_language_id": 1, "base_language_id": 9},
        ],
        users=[{}],
        user_courses=[
            {"course_id": 1},
            {"course_id": 2},
            {"course_id": 2, "user_id": 9},
        ],
        churn_labels=[{}, {}],
        sessions=[
            {"user_course_id": 1, "user_id": 1},
            {"user_course_id": 2},
            {"user_course_id": 2, "user_id": 9},
            {"user_course_id": 2, "arrived_at": datetime(2024, 1, 1)},
            {},
        ],
    )


def test_cleaning_cascades_deletes_and_is_idempotent(spark, faulty, tmp_path):
    output_dir = str(tmp_path / "clean")
    for _ in range(2):
        assert collect_sorted_tuples(
            clean_source_tables(spark, faulty, output_dir)
        ) == [
            ("churn_labels", 2, "orphan", None),
            ("courses", 2, "orphan", None),
            ("sessions", 2, "parent_removed", None),
            ("sessions", 3, "orphan", None),
            ("sessions", 4, "resent", 2),
            ("user_courses", 2, "parent_removed", None),
            ("user_courses", 3, "orphan", None),
        ]
    input_rows = read_rows(faulty, "sessions")
    assert (
        collect_dicts(Sources(spark, output_dir)["sessions"].orderBy("session_id"))
        == input_rows[::4]
    )
    quarantined_df = (
        cleaning.get_quarantine_table(spark, output_dir, SESSIONS)
        .read()
        .orderBy("session_id")
    )
    assert collect_dicts(quarantined_df.drop("reason", "first_id")) == input_rows[1:4]
    assert clean_source_tables(spark, output_dir).isEmpty()


def test_table_with_foreign_key_violation_is_not_published(
    spark, faulty, tmp_path, monkeypatch
):
    find_invalid_rows = cleaning._broken_rows
    monkeypatch.setattr(
        cleaning, "_broken_rows", lambda *args: find_invalid_rows(*args).limit(0)
    )
    with pytest.raises(ConstraintError, match="courses.base_language_id"):
        clean_source_tables(spark, faulty, str(tmp_path))
    assert not cleaning.get_clean_table(spark, str(tmp_path), COURSES).exists()
    with pytest.raises(ValueError, match="their sources"):
        clean_source_tables(spark, faulty, f"{faulty}/")


def test_duplicate_events_are_matched_by_value_not_hash(spark, any_size):
    accuracies = [math.nan, 0.0, None, -math.nan, -0.0, None]
    rows = [{"accuracy_percentage": value} for value in accuracies]
    # Hashing skips nulls, so these two rows produce a hash collision.
    rows += [{"hearts_lost": 1}, {"gems_earned": 1}]
    rows += [{"skill_practiced": text} for text in ("a", "A", "a ", "a")]
    sessions_df = spark.createDataFrame(
        create_arrow_table(SESSIONS, rows), SESSIONS.schema
    )
    assert collect_sorted_tuples(
        cleaning.find_duplicate_events(sessions_df, SESSIONS)
    ) == [(4, 1), (5, 2), (6, 3), (12, 9)]


def test_merges_only_case_and_trailing_space_variants(spark, tmp_path, any_size):
    sigma_variants = ["ΟΔΟΣ", "οδος", "οδοσ"]
    dotted_i_variants = ["i\u0307", "\u0130"]
    variant_groups = [
        ["Web", "web ", "web ", "WEB"],
        ["", "  "],
        sigma_variants,
        dotted_i_variants,
    ]
    distinct_spellings = [
        " web",
        "web\t",
        "web\u00a0",
        "\u00e9",
        "e\u0301",
        "e",
        "\u0131",
        "I",
        "ß",
        "ss",
    ]
    devices = [*sum(variant_groups, []), *distinct_spellings, None]
    input_dir = write_sources(
        tmp_path,
        users=[{"device_type": device} for device in devices],
        churn_labels=[{"churn_flag": flag} for flag in (True, False, None)],
        notifications=[
            {"channel": c, "user_id": u} for c, u in zip("aAAAb", (1, 1, 2, 99, None))
        ],
    )
    spellings_df = category_spelling_merge(spark, input_dir)
    actual = {row[1]: row[2:] for row in collect_sorted_tuples(spellings_df)}
    assert actual["Web"] == (1, "web ", 4, 4, 0.5) and actual["  "] == (
        1,
        "",
        2,
        2,
        None,
    )
    assert actual["a"] == (1, "A", 4, 3, 0.5) and actual["b"] == (1, "b", 1, 0, None)

    normalised_df = normalise_spellings(
        Sources(spark, input_dir), "users", spellings_df
    )
    expected = (
        ["web "] * 4
        + [""] * 2
        + sigma_variants[:1] * 3
        + dotted_i_variants[:1] * 2
        + [*distinct_spellings, None]
    )
    assert [
        device
        for _, device in collect_sorted_tuples(normalised_df, "user_id", "device_type")
    ] == expected
