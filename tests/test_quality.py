import json

from holdfast.operators.constraints import conform_to_schema
from holdfast.plans import exploration, quality
from holdfast.schemas import APP_TABLES, USER_COURSES
from holdfast.sources import output_table
from tests.support import create_df, read_rows, collect_sorted_tuples, write_sources


def test_conform_to_schema_defaults_missing_columns_and_preserves_nulls(spark):
    df = create_df(
        spark,
        [(7, None, 2.9, "x")],
        "user_id int, total_xp int, coin_count double, z string",
    )
    conformed_df = conform_to_schema(df, USER_COURSES)
    assert conformed_df.dtypes == [
        (f.name, f.type.simpleString()) for f in USER_COURSES.fields
    ]
    assert collect_sorted_tuples(conformed_df) == [(None, 7, None, None, 1, None, 0, 2)]


def test_rule_audit_matches_row_by_row_validation(spark, awkward):
    expected = []
    for spec in APP_TABLES:
        rows = read_rows(awkward, spec.name)
        for field in spec.fields:
            values = [row[field.name] for row in rows if row[field.name] is not None]
            violations = {}
            if field.required:
                violations["required"] = len(rows) - len(values)
            if field.max_length:
                violations["length"] = sum(
                    len(value) > field.max_length for value in values
                )
            if field.bounds:
                violations["range"] = sum(not 18 <= value <= 100 for value in values)
            expected += [
                (spec.name, field.name, rule, len(rows), n)
                for rule, n in violations.items()
            ]
    assert collect_sorted_tuples(quality.source_rule_audit(spark, awkward)) == sorted(
        expected
    )
    assert any(count for *_, count in expected)


def test_audits_write_orphan_rows_and_duplicate_keys(spark, tmp_path):
    sessions = [{"user_id": 1}, {"user_id": 9}, {"user_id": 9}, {"user_id": None}]
    source_dir = write_sources(tmp_path, users=[{}], sessions=sessions)
    output_dir = str(tmp_path / "out")

    quality.foreign_key_audit(spark, source_dir, output_dir)
    orphans_df = output_table(spark, output_dir, "orphans").read()
    assert collect_sorted_tuples(
        orphans_df, "child_table", "row_id", "child_column", "missing_key"
    ) == [
        ("sessions", 2, "user_id", 9),
        ("sessions", 3, "user_id", 9),
    ]

    quality.repeated_key_report(spark, source_dir, output_dir)
    ((table_name, key, row_count),) = (
        output_table(spark, output_dir, "repeated_keys").read().collect()
    )
    assert (table_name, row_count) == ("sessions", 2)
    assert json.loads(key) == {
        "user_id": 9,
        "session_start": "2025-01-01 00:00:00.000000",
    }


def test_sample_includes_all_rows_for_sampled_users(spark, awkward, tmp_path):
    sample_df = exploration.user_sample_extract(spark, awkward, str(tmp_path), one_in=4)
    sampled_ids = {
        user_id for (user_id,) in collect_sorted_tuples(sample_df, "user_id")
    }
    assert len(sampled_ids) == -(-len(read_rows(awkward, "users")) // 4)
    for name, key in (("users", "user_id"), ("sessions", "session_id")):
        expected = [
            (row[key],)
            for row in read_rows(awkward, name)
            if row["user_id"] in sampled_ids
        ]
        assert collect_sorted_tuples(
            output_table(spark, str(tmp_path), name).read(), key
        ) == sorted(expected)
