from datetime import date, datetime, timedelta

import pytest

from holdfast.plans.models import user_features_refresh
from holdfast.plans.models.feature_refresh import refresh_features, read_stored_features
from holdfast.sources import Sources, TableGroup
from tests.support import collect_sorted_tuples, write_sources


def march_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day, 12)


def make_activity_row(day: int, arrived_at: datetime) -> dict:
    base_row = {"user_id": 1, "lessons_completed": 1, "xp_gained": day}
    return base_row | {"activity_date": date(2025, 3, day), "arrived_at": arrived_at}


def test_incremental_refresh_counts_late_and_future_dated_rows(
    spark, tmp_path, monkeypatch, written_plans
):
    def refresh(run_at: datetime, *activity_rows: dict) -> tuple:
        sources = Sources(
            spark,
            write_sources(tmp_path / "in", users=[{}], daily_activity=activity_rows),
        )
        features_df = refresh_features(sources, str(tmp_path / "state"), run_at)
        return collect_sorted_tuples(
            features_df, "active_days", "longest_streak", "recency_days", "total_xp"
        )[0]

    boundary_row = make_activity_row(3, march_timestamp(5))
    future_row = make_activity_row(9, march_timestamp(4))
    assert refresh(
        march_timestamp(5),
        make_activity_row(1, march_timestamp(1)),
        boundary_row,
        future_row,
    ) == (2, 1, 1, 4)

    late_row = make_activity_row(2, march_timestamp(5) + timedelta(microseconds=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableGroup, "commit", lambda *_: 1 / 0)
        refresh(march_timestamp(9), boundary_row, late_row)
    for _ in range(2):
        assert refresh(march_timestamp(9), boundary_row, late_row) == (3, 3, 5, 6)
    assert "GreaterThan(arrived_at,2025-03-05T12:00)" in written_plans[-3]

    assert refresh(march_timestamp(10)) == (4, 3, 0, 15)
    with pytest.raises(ValueError, match="last refreshed"):
        refresh(march_timestamp(9))
    snapshot_df = read_stored_features(spark, str(tmp_path / "state"), date(2025, 3, 4))
    assert collect_sorted_tuples(snapshot_df, "total_xp") == [(4,)]
