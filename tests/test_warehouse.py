import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from holdfast.operators.constraints import ConstraintError
from holdfast.plans import warehouse as jobs
from holdfast.plans.warehouse import dimensions
from holdfast.plans.warehouse.bookmarks import read_bookmarks
from holdfast.plans.warehouse.drills import read_published_state
from holdfast.plans.warehouse.facts import (
    ACTIVITY_FACT,
    FACTS,
    NOTIFICATION_FACT,
    SESSION_FACT,
    Run,
    append_since,
    backfill,
)
from holdfast.plans.warehouse.load import append_from_bookmarks, gold_load, simple_load
from holdfast.plans.warehouse.publish import publish
from holdfast.plans.warehouse.star import (
    ALL_TABLES,
    DIM_USER,
    ETL_METADATA,
    FACT_DAILY_ACTIVITY,
    FACT_NOTIFICATION,
    PUBLISHED_TABLES,
    REJECTED_ACTIVITY,
    Warehouse,
)
from holdfast.policy import PREVIOUS_LOAD_AT, CURRENT_LOAD_AT
from holdfast.runtime import Folder, run_concurrently
from holdfast.sources import Sources
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_reference_sql,
    collect_sorted_tuples,
    write_sources,
)


def collect_tables(warehouse: Warehouse) -> dict[str, list[dict]]:
    read_tasks = [
        lambda spec=spec: collect_dicts(warehouse[spec].read()) for spec in ALL_TABLES
    ]
    return {
        spec.name: rows
        for spec, rows in zip(ALL_TABLES, run_concurrently(warehouse.spark, read_tasks))
    }


def assert_unchanged(warehouse: Warehouse, snapshot: dict[str, list[dict]]) -> None:
    for name, rows in collect_tables(warehouse).items():
        assert_same_rows(rows, snapshot[name])


@pytest.fixture(scope="module")
def gold(spark, awkward, tmp_path_factory):
    """Return a warehouse loaded twice, with the second load restarted after a failed fact commit."""
    sources = Sources(spark, awkward)
    location = str(tmp_path_factory.mktemp("gold"))
    gold_load(sources.as_of(PREVIOUS_LOAD_AT), location, PREVIOUS_LOAD_AT)
    original_commit = Warehouse.commit

    def fail_activity_commit(warehouse, change):
        if FACT_DAILY_ACTIVITY.name in change.tables:
            raise OSError("power cut")
        original_commit(warehouse, change)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "commit", fail_activity_commit)
        gold_load(sources, location, CURRENT_LOAD_AT)
    bookmarks = read_bookmarks(Warehouse(spark, location))
    assert (
        bookmarks[ACTIVITY_FACT.job_name]
        == bookmarks["run_gold_load"]
        == PREVIOUS_LOAD_AT
    )
    return gold_load(sources, location, CURRENT_LOAD_AT)


def test_restarted_load_matches_uninterrupted_load(gold, awkward):
    expected = {
        row["job_name"]: row
        for row in run_sql(read_reference_sql(jobs.warehouse_load_restart), awkward)
    }
    tables = collect_tables(gold)
    for bookmark in tables[ETL_METADATA.name]:
        assert (
            list(bookmark.items())[:4]
            == list(expected[bookmark["job_name"]].items())[:4]
        )
    for fact in FACTS:
        rows, expected_count = (
            tables[fact.table.name],
            expected[f"load_{fact.table.name}"]["fact_rows"],
        )
        for key in (fact.table.key, fact.source.key):
            assert len({row[key] for row in rows}) == len(rows) == expected_count
        assert fact.bookmark(gold).last_key == max(row[fact.table.key] for row in rows)
    rejections = [
        (row["activity_id"], row["rejected_at"])
        for row in tables[REJECTED_ACTIVITY.name]
    ]
    assert len(set(rejections)) == len(rejections) > 0


def test_gold_load_is_idempotent(spark, gold, awkward):
    snapshot = collect_tables(gold)
    assert_unchanged(
        gold_load(Sources(spark, awkward), gold.folder, CURRENT_LOAD_AT), snapshot
    )


def test_rejects_loads_that_would_corrupt_history(spark, gold, awkward):
    with pytest.raises(ValueError, match="last loaded"):
        gold_load(Sources(spark, awkward), gold.folder, PREVIOUS_LOAD_AT)
    with pytest.raises(ValueError, match="other kind"):
        simple_load(Sources(spark, awkward), gold.folder)
    with pytest.raises(FileExistsError):
        jobs.load_dim_user_history(spark, awkward, gold.folder)


def test_star_schema_is_queryable_with_sql(spark, gold):
    gold.register_views()
    orphans_df = spark.sql(
        "SELECT * FROM fact_daily_activity ANTI JOIN dim_user USING (user_sk)"
    )
    assert orphans_df.isEmpty() and not spark.table(DIM_USER.name).isEmpty()


def test_published_tables_reflect_later_loads_in_another_session(spark, tmp_path):
    location = str(tmp_path / "the star")
    reader = spark.newSession()
    for _ in range(2):
        publish(spark, location, "learning")
    published_names = {table.name for table in reader.catalog.listTables("learning")}
    assert published_names == {spec.name for spec in PUBLISHED_TABLES}
    assert reader.table("learning.fact_session").isEmpty()

    for count, run_at in enumerate((PREVIOUS_LOAD_AT, CURRENT_LOAD_AT), start=1):
        sessions = [{"user_id": 1, "session_start": CURRENT_LOAD_AT}] * count
        source_dir = write_sources(
            tmp_path / "in", users=[{"age": count}], sessions=sessions
        )
        gold_load(Sources(spark, source_dir), location, run_at)
        joined_df = reader.sql(
            "FROM learning.fact_session JOIN learning.dim_user USING (user_sk)"
        )
        assert (
            collect_sorted_tuples(joined_df, "session_id", "age")
            == [(1, 1), (2, 2)][:count]
        )
    for spec in PUBLISHED_TABLES:
        assert reader.table(f"learning.{spec.name}").schema == spec.schema


def test_reader_never_sees_partial_table_during_load(spark, tmp_path, monkeypatch):
    def load(count: int, run_at: datetime) -> None:
        sessions = [{"user_id": 1, "session_start": CURRENT_LOAD_AT}] * count
        sources = Sources(
            spark, write_sources(tmp_path, users=[{"age": count}], sessions=sessions)
        )
        run = Run(sources, Warehouse(spark, str(tmp_path / "star")), run_at)
        dimensions.merge_user_history(run.warehouse, sources["users"], run_at)
        append_from_bookmarks(run, [SESSION_FACT])

    def record_state() -> None:
        state = {
            row[0]: row[1:] for row in read_published_state(reader, "watched").collect()
        }
        observed_states.append((state["dim_user"][:2], state["fact_session"]))

    def sql_spy(session, statement, **kwargs):
        result = original_sql(session, statement, **kwargs)
        if re.match(r"ALTER (VIEW|TABLE \S+(dim_user|fact_session))", statement):
            record_state()
        return result

    load(1, PREVIOUS_LOAD_AT)
    publish(spark, str(tmp_path / "star"), "watched")
    reader = spark.newSession()
    observed_states = []
    original_sql = SparkSession.sql
    original_move = Folder.move_to
    pre_load_df = reader.table("watched.dim_user")
    monkeypatch.setattr(SparkSession, "sql", sql_spy)
    monkeypatch.setattr(
        Folder,
        "move_to",
        lambda *folders: (record_state(), original_move(*folders), record_state()),
    )
    load(3, CURRENT_LOAD_AT)

    old_state = (1, 1, PREVIOUS_LOAD_AT, 1)
    new_state = (3, 3, CURRENT_LOAD_AT, 2)
    assert list(dict.fromkeys(observed_states)) == [
        ((1, 1), old_state),
        ((2, 1), old_state),
        ((2, 1), new_state),
    ]
    assert collect_sorted_tuples(pre_load_df, "age", "is_current") == [(1, True)]


def test_activity_load_scans_user_dimension_once(spark, awkward, large, written_plans):
    run = Run(Sources(spark, awkward), Warehouse(spark), CURRENT_LOAD_AT)
    dimensions.merge_user_history(run.warehouse, run.sources["users"], run.at)
    written_plans.clear()
    append_from_bookmarks(run, [ACTIVITY_FACT])
    plans = "\n".join(written_plans)
    assert len(re.findall(r"FileScan.*=dim_user/", plans)) == 1
    assert "_salt" in plans and not re.search("Broadcast|Cartesian|Python", plans)


def test_null_session_start_falls_back_to_session_end(spark, tmp_path, written_plans):
    since = datetime(2025, 6, 1, 12)
    before = since - timedelta(microseconds=1)
    after = datetime(2025, 7, 2)
    intervals = [
        (since, after),
        (None, since),
        (None, before),
        (before, after),
        (None, None),
    ]
    sessions = [
        {"session_start": start, "session_end": end} for start, end in intervals
    ]
    run = Run(
        Sources(spark, write_sources(tmp_path, sessions=sessions)),
        Warehouse(spark),
        CURRENT_LOAD_AT,
    )

    def load_twice_and_collect(load_fn, *args) -> list[tuple]:
        for _ in range(2):
            load_fn(run, SESSION_FACT, *args)
        return collect_sorted_tuples(
            run.warehouse[SESSION_FACT.table].read(), "session_id", "date_id"
        )

    incremental_rows = load_twice_and_collect(append_since, since)
    backfilled_rows = load_twice_and_collect(backfill)
    assert incremental_rows == [(1, 20250601), (2, 20250601)]
    assert backfilled_rows == [
        *incremental_rows,
        (3, 20250601),
        (4, 20250601),
        (5, None),
    ]
    assert "Or(GreaterThanOrEqual(session_start,2025-06-01T12:00)" in written_plans[0]


def test_simple_load_is_idempotent(spark, awkward, tmp_path):
    sources = Sources(spark, awkward)
    snapshot = collect_tables(simple_load(sources, str(tmp_path), CURRENT_LOAD_AT))
    assert_unchanged(simple_load(sources, str(tmp_path), CURRENT_LOAD_AT), snapshot)


def test_bookmark_is_truncated_for_date_columns_and_supports_lookback(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        users=[{}],
        daily_activity=[
            {"user_id": 1, "activity_date": date(2025, 8, day)} for day in (29, 30)
        ],
        notifications=[
            {"sent_date": datetime(2025, 8, 30, hour)} for hour in (10, 11, 12)
        ],
    )
    run = Run(Sources(spark, source_dir), Warehouse(spark), datetime(2025, 8, 30, 12))
    dimensions.merge_user_history(run.warehouse, run.sources["users"], run.at)
    for fact in FACTS:
        with run.warehouse.change() as change:
            fact.bookmark(run.warehouse).at(run.at).store(change)

    append_from_bookmarks(run, FACTS)
    assert collect_sorted_tuples(
        run.warehouse[FACT_DAILY_ACTIVITY].read(), "activity_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        run.warehouse[FACT_NOTIFICATION].read(), "notification_id"
    ) == [(3,)]
    append_from_bookmarks(run, [NOTIFICATION_FACT], look_back=timedelta(hours=1))
    assert collect_sorted_tuples(
        run.warehouse[FACT_NOTIFICATION].read(), "notification_id"
    ) == [(2,), (3,)]


def test_backfill_loads_rejected_activity_once_user_exists(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, users=[{}], daily_activity=[{"user_id": 1}, {"user_id": None}]
    )
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark)
    backfill(Run(sources, warehouse, PREVIOUS_LOAD_AT), ACTIVITY_FACT)
    assert warehouse[FACT_DAILY_ACTIVITY].read().isEmpty()

    dimensions.overwrite_users(warehouse, sources["users"], CURRENT_LOAD_AT)
    backfill(Run(sources, warehouse, CURRENT_LOAD_AT), ACTIVITY_FACT)
    assert collect_sorted_tuples(
        warehouse[FACT_DAILY_ACTIVITY].read(), "activity_id", "user_sk"
    ) == [(1, 1)]
    rejections = collect_sorted_tuples(
        warehouse[REJECTED_ACTIVITY].read(), "activity_id", "rejected_at"
    )
    assert rejections == [(1, PREVIOUS_LOAD_AT), (2, PREVIOUS_LOAD_AT)]


@pytest.fixture
def old_and_new_sessions(tmp_path):
    start_times = [
        datetime(2019, 1, 1),
        datetime(2024, 8, 31, 23, 59),
        datetime(2024, 9, 1),
    ]
    return write_sources(
        tmp_path / "in", sessions=[{"session_start": start} for start in start_times]
    )


def read_session_ids(directory) -> list[int]:
    """Return sorted session IDs from all Parquet files under a directory, including hidden files."""
    files = [pq.ParquetFile(file) for file in directory.rglob("*.parquet")]
    return sorted(
        session_id
        for file in files
        for session_id in file.read()["session_id"].to_pylist()
    )


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_archive_rerun_moves_old_partitions_after_interruption(
    spark,
    old_and_new_sessions,
    tmp_path,
    monkeypatch,
    written_plans,
    moves_before_the_stop,
):
    output_dir = tmp_path / "out"
    original_move = Folder.move_to
    allowed_moves = iter(range(moves_before_the_stop))

    def archive(**options):
        return jobs.archive_old_sessions(
            spark, old_and_new_sessions, str(output_dir), **options
        )

    archive(first_live_month=0)
    live_files = sorted(output_dir.glob("live/**/month_id=202409/*"))
    written_plans.clear()
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "move_to",
            lambda *folders: (next(allowed_moves), original_move(*folders)),
        )
        archive()
    assert read_session_ids(output_dir) == [1, 2, 3]

    for _ in range(2):
        monthly_counts = collect_sorted_tuples(
            archive(), "month_id", "tier", "row_count"
        )
        assert monthly_counts == [
            (201901, "archive", 1),
            (202408, "archive", 1),
            (202409, "live", 1),
        ]
    for tier, expected_ids in (("live", [3]), ("archive", [1, 2])):
        tier_df = spark.read.parquet(str(output_dir / tier / "sessions"))
        assert (
            read_session_ids(output_dir / tier)
            == sorted(row.session_id for row in tier_df.collect())
            == expected_ids
        )
    assert (
        sorted(output_dir.glob("live/**/month_id=202409/*")) == live_files
        and not written_plans
    )


def test_late_session_lookup_prunes_other_month_partitions(
    spark, tmp_path, written_plans
):
    sessions = [{"session_start": datetime(2024, month, 1)} for month in (7, 8, 9, 8)]
    for count in (3, 4):
        source_dir = write_sources(tmp_path / "in", sessions=sessions[:count])
        monthly_counts_df = jobs.archive_old_sessions(
            spark, source_dir, str(tmp_path / "out")
        )
    assert collect_sorted_tuples(monthly_counts_df, "tier", "row_count") == [
        ("archive", 1),
        ("archive", 2),
        ("live", 1),
    ]
    assert len(re.findall(r"PartitionFilters: [^]]*= 202408", written_plans[-1])) == 2


def test_partition_failing_validation_is_not_archived(spark, tmp_path):
    duplicates = [{"session_id": 1, "session_start": datetime(2024, 1, 1)}] * 2
    with pytest.raises(ConstraintError):
        jobs.archive_old_sessions(
            spark, write_sources(tmp_path, sessions=duplicates), str(tmp_path)
        )
    assert (
        read_session_ids(tmp_path / "live") == [1, 1]
        and not (tmp_path / "archive").exists()
    )


def test_corrupt_file_leaves_all_partitions_in_live_tier(
    spark, old_and_new_sessions, tmp_path
):
    output_dir = tmp_path / "out"
    jobs.archive_old_sessions(
        spark, old_and_new_sessions, str(output_dir), first_live_month=0
    )
    (file,) = output_dir.glob("live/**/month_id=202408/*.parquet")
    # Corrupt the Parquet file by zeroing out 50 bytes.
    file.write_bytes(file.read_bytes()[:100] + bytes(50) + file.read_bytes()[150:])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.archive_old_sessions(spark, old_and_new_sessions, str(output_dir))
    assert (
        len(list(output_dir.glob("live/**/month_id=*"))) == 3
        and not (output_dir / "archive").exists()
    )
