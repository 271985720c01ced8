import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from holdfast.runtime import Folder
from holdfast.sources import Table
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "id bigint, month int"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a fresh handle on the same table, simulating a new run."""
    return lambda: Table(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), ["month"]
    )


def test_missing_or_new_table_reads_as_empty_with_schema(open_table, tmp_path):
    table = open_table()
    assert not table.exists() and table.read().dtypes == [
        ("id", "bigint"),
        ("month", "int"),
    ]
    table.create()
    table.create()
    assert len(list(tmp_path.glob("table/write=*"))) == 1 and table.read().isEmpty()


def test_job_can_overwrite_its_source_table(spark, open_table):
    table = open_table()
    table.append(create_df(spark, [(1, 1)], SCHEMA))
    table.append(create_df(spark, [(2, 2)], SCHEMA), tag="second")
    before_df = table.read()
    assert table.has("second") and not table.has("first")

    table.replace(before_df.withColumn("id", col("id") * 10))
    assert collect_sorted_tuples(open_table().read()) == [(10, 1), (20, 2)]
    assert collect_sorted_tuples(spark.read.parquet(table.path), "id") == [(10,), (20,)]
    assert table.unused_folders() == []


def test_previous_run_version_is_retained_but_hidden_from_parquet_reads(
    spark, open_table, tmp_path
):
    open_table().append(create_df(spark, [(1, 1)], SCHEMA))
    (tmp_path / "table" / "_notes.txt").write_text("someone else's")
    table = open_table()
    table.replace(create_df(spark, [(2, 1)], SCHEMA))
    assert collect_sorted_tuples(spark.read.parquet(table.path), "id") == [(2,)]
    assert [
        collect_sorted_tuples(spark.read.parquet(path), "id")
        for path in table.unused_folders()
    ] == [[(1,)]]
    assert (tmp_path / "table" / "_notes.txt").exists()


@pytest.mark.parametrize("renames", range(4))
def test_replace_recovers_from_failure_between_any_two_renames(
    spark, open_table, monkeypatch, renames
):
    for row in ((1, 1), (2, 1)):
        open_table().append(create_df(spark, [row], SCHEMA))
    original_move = Folder.move_to
    allowed_renames = iter(range(renames))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "move_to",
            lambda *folders: (next(allowed_renames), original_move(*folders)),
        )
        open_table().replace(create_df(spark, [(2, 1), (3, 1)], SCHEMA))
    table = open_table()
    expected = [(2,), (3,)] if renames else [(1,), (2,)]
    assert collect_sorted_tuples(table.read(), "id") == expected
    parquet_rows = collect_sorted_tuples(
        spark.read.schema("id bigint").parquet(table.path), "id"
    )
    assert len(parquet_rows) == len(set(parquet_rows))
    table.append(create_df(spark, [(4, 1)], SCHEMA))
    assert collect_sorted_tuples(spark.read.parquet(table.path), "id") == [
        *expected,
        (4,),
    ]


def test_failed_write_or_validation_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.append(create_df(spark, [(1, 1)], SCHEMA))
    fail_on_last_row = when(col("id") < 7, 1).otherwise(raise_error("disk full"))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8, numPartitions=8).withColumn("month", fail_on_last_row)
        )
    with pytest.raises(ZeroDivisionError):
        table.replace(
            create_df(spark, [(2, 2)], SCHEMA), check=lambda df: df.count() / 0
        )
    assert collect_sorted_tuples(open_table().read()) == [(1, 1)]

    table.append(create_df(spark, [(3, 1)], SCHEMA))
    assert collect_sorted_tuples(open_table().read()) == [(1, 1), (3, 1)]


def test_moves_partitions_from_any_run_to_target_table(spark, open_table, tmp_path):
    open_table().append(create_df(spark, [(1, 1), (2, 5)], SCHEMA))
    table = open_table()
    target = Table(spark, str(tmp_path / "target"))
    table.append(create_df(spark, [(3, 2)], SCHEMA))
    table.move_partitions(["month=1", "month=2", "month=9"], target)
    assert collect_sorted_tuples(table.read()) == [(2, 5)] and collect_sorted_tuples(
        target.read()
    ) == [(1, 1), (3, 2)]
    assert [file.parent.name for file in tmp_path.glob("table/**/*.parquet")] == [
        "month=5"
    ]

    table.append(create_df(spark, [(5, 1)], SCHEMA))
    assert collect_sorted_tuples(table.read(), "id") == [(2,), (5,)]


def test_reads_table_by_path_without_explicit_schema(spark, open_table):
    table = open_table()
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()
    Table(spark, f"{table.path}-flat", table.schema).create()
    assert Table(spark, f"{table.path}-flat").read().columns == ["id", "month"]
    table.append(create_df(spark, [(1, 1), (2, 5)], SCHEMA))
    assert collect_sorted_tuples(Table(spark, table.path).read()) == [(1, 1), (2, 5)]
