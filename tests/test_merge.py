from datetime import date, datetime

import pytest

from holdfast.operators.constraints import ConstraintError
from holdfast.operators.merge import apply_changes, compute_net_changes
from holdfast.plans.warehouse import catalog_net_changes, dimensions
from holdfast.plans.warehouse.star import DIM_DEVICE, DIM_LANGUAGE, DIM_USER, Warehouse
from holdfast.policy import PREVIOUS_LOAD_AT
from holdfast.schemas import COURSES, LANGUAGES, USERS
from holdfast.sources import Sources
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)

FIRST = datetime(2025, 1, 1)
SECOND = datetime(2025, 2, 1)


def table(spark, spec, *rows):
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def test_build_date_dimension(spark):
    days = dimensions.build_date_dimension(spark, *dimensions.CALENDAR_RANGE).collect()
    assert (len(days), sum(day.is_weekend for day in days)) == (4018, 1148)
    assert (
        next(day.day_of_week for day in days if day.full_date == date(2025, 8, 31)) == 1
    )


@pytest.mark.parametrize(("only_changed", "stored"), [(True, None), (False, "")])
def test_merge_languages_null_to_empty_string(spark, only_changed, stored):
    warehouse = Warehouse(spark)
    for script_type in (None, ""):
        languages_df = table(spark, LANGUAGES, {"script_type": script_type})
        dimensions.merge_languages(warehouse, languages_df, only_changed)
    assert collect_sorted_tuples(
        warehouse[DIM_LANGUAGE].read(), "language_sk", "script_type"
    ) == [(1, stored)]


def test_merge_devices_uppercases_types_and_preserves_surrogate_keys(spark):
    warehouse = Warehouse(spark)
    for run_at, devices in (
        (FIRST, ["iOS", "IOS", None, "Web"]),
        (SECOND, ["web", "Android"]),
    ):
        users_df = table(spark, USERS, *[{"device_type": device} for device in devices])
        dimensions.merge_devices(warehouse, users_df, run_at)
    actual = collect_sorted_tuples(warehouse[DIM_DEVICE].read())
    assert actual == [(1, "IOS", FIRST), (2, "WEB", FIRST), (3, "ANDROID", SECOND)]


def test_scd2_merge_expires_and_inserts_versions_at_same_timestamp(spark):
    warehouse = Warehouse(spark)
    dimensions.merge_user_history(warehouse, table(spark, USERS, {}, {}, {}), FIRST)
    updates_df = table(spark, USERS, {}, {"age": 30}, {"user_id": 4})
    for run_at in (SECOND, datetime(2025, 3, 1)):
        dimensions.merge_user_history(warehouse, updates_df, run_at)
        columns = ("user_sk", "user_id", "effective_from", "effective_to", "is_current")
        assert collect_sorted_tuples(warehouse[DIM_USER].read(), *columns) == [
            (1, 1, FIRST, None, True),
            (2, 2, FIRST, SECOND, False),
            (3, 3, FIRST, None, True),
            (4, 2, SECOND, None, True),
            (5, 4, SECOND, None, True),
        ]


@pytest.mark.parametrize(
    "merge", [dimensions.merge_user_history, dimensions.overwrite_users]
)
def test_duplicate_user_ids_raise_without_publishing(spark, merge):
    warehouse = Warehouse(spark)
    duplicates_df = table(
        spark, USERS, {"user_id": 1, "age": 20}, {"user_id": 1, "age": 21}
    )
    with pytest.raises(ConstraintError):
        merge(warehouse, duplicates_df, FIRST)
    assert not warehouse[DIM_USER].exists()


def test_applying_net_changes_reproduces_new_snapshot(spark):
    schema = "id int, name string, size int"
    before_df = create_df(
        spark, [(1, None, None), (2, None, 1), (3, "a", 1), (4, None, None)], schema
    )
    after_df = create_df(
        spark, [(1, None, None), (2, "", 1), (3, "a", None), (5, None, None)], schema
    )
    changes_df = compute_net_changes(before_df, after_df, ["id"])
    expected_operations = [(2, "update"), (3, "update"), (4, "delete"), (5, "insert")]
    assert collect_sorted_tuples(changes_df, "id", "operation") == expected_operations
    assert collect_sorted_tuples(
        apply_changes(before_df, changes_df, ["id"])
    ) == collect_sorted_tuples(after_df)


@pytest.mark.parametrize("spec", [LANGUAGES, COURSES], ids=lambda spec: spec.name)
def test_catalog_changes_sync_replica_with_source(spark, awkward, spec):
    sources = Sources(spark, awkward)
    changes_df = catalog_net_changes(spark, awkward).filter(
        f"table_name = '{spec.name}'"
    )
    changes_df = changes_df.withColumnRenamed("row_id", spec.key).select(
        "operation", *spec.columns
    )
    replica_df = apply_changes(
        sources.as_of(PREVIOUS_LOAD_AT)[spec.name], changes_df, [spec.key]
    )
    assert_same_rows(collect_dicts(replica_df), collect_dicts(sources[spec.name]))


@pytest.mark.parametrize(
    "merge",
    [
        dimensions.merge_user_history,
        dimensions.overwrite_users,
        dimensions.merge_devices,
    ],
)
def test_merge_without_changes_writes_no_files(spark, tmp_path, merge):
    users_df = table(spark, USERS, {"device_type": "web"}, {})
    merge(Warehouse(spark, str(tmp_path)), users_df, FIRST)
    files_before = sorted(tmp_path.rglob("*"))
    merge(Warehouse(spark, str(tmp_path)), users_df, SECOND)
    assert sorted(tmp_path.rglob("*")) == files_before
