"""Test backfills of late-arriving rows that span many days."""

from datetime import datetime, timedelta

from holdfast.plans.warehouse.facts import SESSION_FACT, Run, backfill
from holdfast.plans.warehouse.star import FACT_SESSION, Warehouse
from holdfast.sources import Sources
from tests.support import shuffled_rows, collect_sorted_tuples, write_sources

FIRST_RUN = datetime(2025, 3, 1)
SECOND_RUN = datetime(2025, 3, 2)


def make_session_rows(count: int, arrived_at: datetime) -> list[dict]:
    start_times = [datetime(2025, 1, 1) + timedelta(days=n % 20) for n in range(count)]
    return [{"session_start": start, "arrived_at": arrived_at} for start in start_times]


def test_backfill_with_late_rows_on_every_day_does_not_shuffle_existing_ids(
    spark, large, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "star"))
    initial_rows = make_session_rows(5000, FIRST_RUN)

    def run_backfill(run_at: datetime, rows: list[dict]) -> None:
        sources = Sources(
            spark, write_sources(tmp_path / f"in-{run_at.day}", sessions=rows)
        )
        backfill(Run(sources, warehouse, run_at), SESSION_FACT)

    run_backfill(FIRST_RUN, initial_rows)
    with shuffled_rows(spark) as shuffle_counts:
        run_backfill(SECOND_RUN, initial_rows + make_session_rows(20, SECOND_RUN))
    assert collect_sorted_tuples(warehouse[FACT_SESSION].read(), "session_id") == list(
        zip(range(1, 5021))
    )
    assert sum(shuffle_counts) < 500
