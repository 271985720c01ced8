import shutil
from functools import partial

import pytest
from pyspark.sql.functions import count, lit

from holdfast.runtime import run_concurrently
from holdfast.schemas import BIGINT, INT, Field, TableSpec
from holdfast.sources import TableGroup
from holdfast.sources.catalog import Namespace, list_published_namespaces
from holdfast.sources.table_group import PART_COL, TIER_COL
from tests.support import (
    list_parquet_files,
    create_df,
    get_physical_plan,
    corrupt_files,
    collect_sorted_tuples,
)

EVENTS = TableSpec(
    "events", (Field("id", BIGINT), Field("month", INT)), partition_by=("month",)
)
TOTALS = TableSpec("totals", (Field("total", BIGINT),))
SPECS = (EVENTS, TOTALS)


@pytest.fixture
def open_group(spark, tmp_path):
    """Return a factory that opens a fresh handle on the same table group, simulating a new run."""
    return lambda: TableGroup(spark, str(tmp_path / "the group's tables"))


@pytest.fixture
def add(spark, open_group):
    """Write rows to a part of EVENTS and their count to TOTALS in a single transaction."""

    def write_events(
        part: str, *events: tuple, replacing=(), tier=None, group=None
    ) -> None:
        with (group or open_group()).change(tier) as txn:
            events_df = create_df(spark, events, "id bigint, month int").withColumn(
                PART_COL, lit(part)
            )
            written_df = txn.write(EVENTS, events_df, replacing)
            txn.replace(TOTALS, written_df.agg(count("*").alias("total")))

    return write_events


def test_table_is_empty_with_schema_until_rows_are_written(spark, open_group):
    table = open_group()[EVENTS]
    table.append(create_df(spark, [], "id bigint, month int"))
    assert not open_group().versions() and table.read().schema == EVENTS.schema
    assert table.read().isEmpty() and not table.exists()


def test_reads_latest_version_of_each_partition(open_group, add):
    add("a", (1, 1), (2, 2), (3, 3))
    add("1e3", (4, 1))
    before_df = open_group()[EVENTS].read()
    add("a", (5, 2), replacing=["part=a/month=3"])
    actual = collect_sorted_tuples(open_group()[EVENTS].placed(), "id", PART_COL)
    assert actual == [(1, "a"), (4, "1e3"), (5, "a")]
    assert collect_sorted_tuples(before_df, "id") == [(1,), (2,), (3,), (4,)]
    unused_paths = [
        path.split("/version=")[1] for path in open_group().unused_folders([EVENTS])
    ]
    assert unused_paths == [f"1/table=events/part=a/month={month}" for month in (2, 3)]


def test_failed_transaction_rolls_back_all_tables(spark, open_group, add, tmp_path):
    add("a", (1, 1))
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(ZeroDivisionError), open_group().change() as txn:
        txn.write(EVENTS, create_df(spark, [(2, 2)], "id bigint, month int"))
        txn.replace(TOTALS, create_df(spark, [(1 / 0,)], "total bigint"))
    assert (
        list_parquet_files(tmp_path) == files_before
        and open_group().unused_folders(SPECS) == []
    )


def test_cleanup_deletes_only_files_from_current_run(open_group, add, tmp_path):
    add("a", (1, 1))
    previous_run_files = list_parquet_files(tmp_path)
    group = open_group()
    add("a", (2, 1), group=group)
    add("a", (3, 1), group=group)
    group[EVENTS].free_own_replaced()
    assert previous_run_files <= list_parquet_files(tmp_path) and collect_sorted_tuples(
        group[EVENTS].read()
    ) == [(3, 1)]
    assert [partition.version for partition in open_group()[EVENTS].replaced()] == [1]


def test_storage_tier_is_tracked_across_runs_and_raises_when_missing(
    open_group, add, tmp_path
):
    add("a", (1, 1), (2, 2))
    add("a", (1, 1), tier=str(tmp_path / "far"))
    tiers = dict(collect_sorted_tuples(open_group()[EVENTS].placed(), "id", TIER_COL))
    assert tiers == {1: f"file:{tmp_path}/far", 2: open_group().folder}
    (tmp_path / "far").rename(tmp_path / "unmounted")
    with pytest.raises(FileNotFoundError, match="far"):
        open_group()[EVENTS].read()


def test_rejects_storage_tier_owned_by_another_group(spark, add, tmp_path):
    add("a", (1, 1), tier=str(tmp_path / "far"))
    other_group = TableGroup(spark, str(tmp_path / "other"))
    with pytest.raises(FileExistsError):
        add("a", (2, 1), tier=str(tmp_path / "far"), group=other_group)
    assert not other_group[EVENTS].exists()


def test_concurrent_transactions_all_commit(spark, open_group, add):
    run_concurrently(spark, [partial(add, str(n), (n, 1)) for n in range(6)])
    assert collect_sorted_tuples(open_group()[EVENTS].read(), "id") == [
        (n,) for n in range(6)
    ]


def test_namespace_tables_update_together_and_only_on_switch(spark, open_group, add):
    def read_published_rows() -> list[tuple]:
        return collect_sorted_tuples(
            reader.sql("SELECT id, (SELECT * FROM moving.totals) FROM moving.events")
        )

    namespace = Namespace(open_group(), SPECS, "moving")
    reader = spark.newSession()
    namespace.create()
    assert read_published_rows() == []
    for events, expected in (
        ([(1, 1), (2, 2)], [(1, 2), (2, 2)]),
        ([(3, 2)], [(1, 1), (3, 1)]),
    ):
        rows_before = read_published_rows()
        add("a", *events)
        assert read_published_rows() == rows_before
        namespace.switch()
        assert read_published_rows() == expected


def test_unused_folders_are_safe_to_delete(spark, open_group, add):
    namespace = Namespace(open_group(), SPECS, "tidied")
    add("a", (1, 1), (2, 2), (3, 3))
    namespace.create()
    add("a", (4, 2), replacing=["part=a/month=3"])
    namespace.switch()
    for folder in open_group().unused_folders(SPECS):
        shutil.rmtree(folder.removeprefix("file:"))
    for _ in range(2):
        assert collect_sorted_tuples(spark.table("tidied.events")) == [(1, 1), (4, 2)]
        Namespace(open_group(), SPECS, "tidied").switch()
    assert collect_sorted_tuples(open_group()[EVENTS].read()) == [(1, 1), (4, 2)]


def test_catalog_table_prunes_partitions_and_columns(spark, open_group, add, tmp_path):
    add("a", (1, 1), (2, 2))
    Namespace(open_group(), SPECS, "pruning").create()
    corrupt_files(
        file for file in list_parquet_files(tmp_path) if file.parent.name != "month=2"
    )
    df = spark.newSession().sql(
        "SELECT id FROM pruning.events WHERE month = 2 AND id > 0"
    )
    assert (
        collect_sorted_tuples(df) == [(2,)]
        and get_physical_plan(df).count("FileScan") == 1
    )
    assert "GreaterThan(id,0)" in get_physical_plan(
        df
    ) and "(1 paths)" in get_physical_plan(df)


def test_namespace_is_bound_to_one_location_and_drop_preserves_data(
    spark, open_group, add, tmp_path
):
    add("a", (1, 1))
    Namespace(open_group(), SPECS, "Taken").create()
    assert list_published_namespaces(open_group()) == ["taken"]
    with pytest.raises(ValueError, match="another folder"):
        Namespace(TableGroup(spark, str(tmp_path / "other")), SPECS, "taken").create()
    with pytest.raises(ValueError, match="only letters"):
        Namespace(open_group(), SPECS, "a`b").create()
    for database in ("taken", "taken_storage"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    assert collect_sorted_tuples(open_group()[EVENTS].read()) == [(1, 1)]
    assert not Namespace(open_group(), SPECS, "taken").exists()
