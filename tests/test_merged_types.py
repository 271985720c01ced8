"""Tests for loads that deduplicate notification types, ignoring case and trailing spaces."""

from holdfast.plans.warehouse.load import catch_up_load
from holdfast.plans.warehouse.star import DIM_NOTIFICATION_TYPE, FACT_NOTIFICATION
from holdfast.policy import PREVIOUS_LOAD_AT, CURRENT_LOAD_AT
from holdfast.sources import Sources
from tests.support import collect_sorted_tuples, write_sources


def write_notifications(
    source_dir, previous_types: list[str | None], current_types: list[str | None]
) -> str:
    notifications = [
        {"notification_type": notification_type, "arrived_at": arrived_at}
        for types, arrived_at in (
            (previous_types, PREVIOUS_LOAD_AT),
            (current_types, CURRENT_LOAD_AT),
        )
        for notification_type in types
    ]
    return write_sources(source_dir, notifications=notifications)


def test_enabling_merge_spellings_adds_no_duplicates_and_preserves_keys(
    spark, tmp_path
):
    source_dir = write_notifications(tmp_path / "in", ["Tip", "tip"], ["tip", "TIP "])
    sources = Sources(spark, source_dir)
    warehouse_dir = str(tmp_path / "star")
    catch_up_load(sources.as_of(PREVIOUS_LOAD_AT), warehouse_dir, PREVIOUS_LOAD_AT)
    warehouse = catch_up_load(
        sources, warehouse_dir, CURRENT_LOAD_AT, merge_spellings=True
    )
    keys = collect_sorted_tuples(
        warehouse[FACT_NOTIFICATION].read(), "notification_id", "notification_type_sk"
    )
    assert keys == [(1, 1), (2, 2), (3, 1), (4, 1)]
    assert warehouse[DIM_NOTIFICATION_TYPE].read().count() == 2
