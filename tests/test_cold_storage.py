from datetime import datetime

import pytest

from holdfast.operators.constraints import ConstraintError
from holdfast.plans.warehouse.cold_storage import (
    summarise_months_by_tier,
    move_old_months,
    tiered_load,
)
from holdfast.plans.warehouse.drills import stopped_before_commit
from holdfast.plans.warehouse.facts import Run
from holdfast.plans.warehouse.load import catch_up_load
from holdfast.plans.warehouse.star import FACT_SESSION, Warehouse
from holdfast.policy import PREVIOUS_LOAD_AT, CURRENT_LOAD_AT
from holdfast.sources import Sources
from holdfast.sources.table_group import Change
from tests.support import list_parquet_files, collect_sorted_tuples, write_sources


@pytest.fixture
def cold(spark, tmp_path):
    """Mount the `cold` directory on a separate ViewFS file system so that renames into it fail."""
    (tmp_path / "cold").mkdir()
    mount = f"cold{abs(hash(tmp_path))}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount}.link./store", (tmp_path / "cold").as_uri()
    )
    return f"viewfs://{mount}/store/facts"


@pytest.fixture
def sessions_in(spark, tmp_path):
    def create_sources(*months: int) -> Sources:
        rows = [
            {"user_id": 1, "session_start": datetime(2025, month, 1)}
            for month in months
        ]
        return Sources(spark, write_sources(tmp_path / "in", users=[{}], sessions=rows))

    return create_sources


def tiers(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        summarise_months_by_tier(warehouse, CURRENT_LOAD_AT),
        "month_id",
        "tier",
        "row_count",
    )


def get_partition_months(files) -> list[str]:
    return sorted(
        file.parent.name[-2:] for file in files if "month_id" in file.parent.name
    )


def test_partitions_moved_across_file_systems_read_as_one_table(
    spark, sessions_in, cold, tmp_path
):
    live_dir = str(tmp_path / "live")
    first_load = tiered_load(
        sessions_in(1, 2, 3, 4), live_dir, cold, PREVIOUS_LOAD_AT, 202503
    )
    initial_rows = collect_sorted_tuples(first_load[FACT_SESSION].read())
    cold_files = list_parquet_files(tmp_path / "cold")
    assert get_partition_months(cold_files) == ["01", "02"]
    assert get_partition_months(list_parquet_files(tmp_path / "live")) == ["03", "04"]

    second_load = tiered_load(
        sessions_in(1, 2, 3, 4, 2), live_dir, cold, CURRENT_LOAD_AT, 202504
    )
    expected = [
        (202501, "cold", 1),
        (202502, "cold", 2),
        (202503, "cold", 1),
        (202504, "live", 1),
    ]
    assert (
        tiers(second_load) == expected
        and collect_sorted_tuples(second_load[FACT_SESSION].read())[:4] == initial_rows
    )
    assert cold_files < list_parquet_files(tmp_path / "cold")
    assert get_partition_months(list_parquet_files(tmp_path / "cold") - cold_files) == [
        "02",
        "03",
    ]
    (stale_partition_dir,) = second_load.unused_folders([FACT_SESSION])
    assert (
        stale_partition_dir.startswith(f"file:{live_dir}")
        and stale_partition_dir[-2:] == "03"
    )

    non_tiered_load = catch_up_load(
        sessions_in(1, 2, 3, 4, 2), live_dir, CURRENT_LOAD_AT
    )
    assert tiers(non_tiered_load) == expected
    non_tiered_load.publish("tiered")
    catalog_df = spark.newSession().table("tiered.fact_session")
    assert collect_sorted_tuples(catalog_df) == collect_sorted_tuples(
        non_tiered_load[FACT_SESSION].read()
    )


def test_interrupted_or_incomplete_copy_leaves_partitions_in_live_tier(
    sessions_in, cold, tmp_path, monkeypatch
):
    sources = sessions_in(1, 1, 4)
    original_write = Change.write
    run = Run(
        sources,
        catch_up_load(sources, str(tmp_path / "live"), CURRENT_LOAD_AT),
        CURRENT_LOAD_AT,
    )
    with stopped_before_commit(run) as interrupted_run:
        move_old_months(interrupted_run.warehouse, cold, 202502, FACT_SESSION)

    def write_with_missing_rows(change, spec, df, **options):
        return original_write(change, spec, df.filter("session_id > 1"), **options)

    with monkeypatch.context() as patcher, pytest.raises(ConstraintError):
        patcher.setattr(Change, "write", write_with_missing_rows)
        move_old_months(run.warehouse, cold, 202502, FACT_SESSION)
    with pytest.raises(ValueError, match="must differ"):
        move_old_months(run.warehouse, f"file://{tmp_path}/live/", 202502, FACT_SESSION)
    assert tiers(run.warehouse) == [(202501, "live", 2), (202504, "live", 1)]

    for _ in range(2):
        move_old_months(run.warehouse, cold, 202502, FACT_SESSION)
        assert tiers(run.warehouse) == [(202501, "cold", 2), (202504, "live", 1)]
