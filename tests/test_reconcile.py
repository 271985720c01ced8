import random

import pytest
from pyspark.sql.functions import col

from holdfast.operators.joins import lookup
from holdfast.operators.reconcile import checksums, find_missing_rows
from holdfast.runtime import materialize
from tests.support import create_df, shuffled_rows, collect_sorted_tuples

SCHEMA = "id bigint, day int, arrival int"


def collect_missing_rows(
    spark, source_rows: list[tuple], target_rows: list[tuple], **options
) -> list[tuple]:
    dfs = create_df(spark, source_rows, SCHEMA), create_df(spark, target_rows, SCHEMA)
    return collect_sorted_tuples(
        find_missing_rows(*dfs, "id", by=["day"], arrival="arrival", **options)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_find_missing_rows_matches_anti_join(spark, any_size, seed):
    rng = random.Random(seed)
    days = [None, *range(30)]
    arrivals = [None, *range(9)][seed - 1 :]
    source_rows = [(n, rng.choice(days), rng.choice(arrivals)) for n in range(200)]
    target_rows = rng.sample(source_rows, 185) + [
        (n, rng.choice(days), 0) for n in range(200, 205)
    ]
    assert collect_missing_rows(spark, source_rows, target_rows) == [
        row for row in source_rows if row not in target_rows
    ]


@pytest.mark.parametrize("held_through", [-1, 4, 9])
def test_incorrect_high_watermark_does_not_affect_result(spark, large, held_through):
    rng = random.Random(3)
    days = [None, *range(30)]
    arrivals = [None, *range(9)]
    source_rows = [(n, rng.choice(days), rng.choice(arrivals)) for n in range(200)]
    moved_rows = [(n, rng.choice([7, 99]), 0) for n in range(10)]
    target_rows = moved_rows + rng.sample(source_rows[10:], 170)
    expected = [row for row in source_rows[10:] if row not in target_rows]
    assert (
        collect_missing_rows(spark, source_rows, target_rows, held_through=held_through)
        == expected
    )


@pytest.mark.parametrize("first_day_offered", [0, 15])
def test_late_rows_on_all_days_and_expired_days_do_not_shuffle_target_keys(
    spark, large, first_day_offered
):
    target_rows = [(n, n % 20, 1) for n in range(20_000)]
    late_rows = [(20_000 + day, day, 2) for day in range(20)]
    source_rows = [
        row for row in target_rows if row[1] >= first_day_offered
    ] + late_rows
    with shuffled_rows(spark) as shuffle_counts:
        assert (
            collect_missing_rows(spark, source_rows, target_rows, held_through=1)
            == late_rows
        )
    assert sum(shuffle_counts) < 500


def test_distinguishes_replaced_keys_from_rows_moved_between_days(spark, any_size):
    assert collect_missing_rows(
        spark, [(1, 5, 0), (3, 6, 0)], [(2, 5, 0), (3, 7, 0)]
    ) == [(1, 5, 0)]
    assert (
        collect_missing_rows(spark, [(1, 5, 0)], [(1, 5, 0)])
        == collect_missing_rows(spark, [], [(1, 5, 0)])
        == []
    )


def test_checksums_ignore_row_order_and_detect_value_changes(spark):
    def checksum_rows(*rows: tuple) -> dict:
        return checksums(create_df(spark, rows, SCHEMA), "day", ["id", "arrival"])

    assert (
        checksum_rows((1, 5, 0), (2, 5, 1))
        == checksum_rows((2, 5, 1), (1, 5, 0))
        != checksum_rows((1, 5, 1), (2, 5, 0))
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_lookup_prefilters_large_table_before_shuffle(spark, large, how):
    users_df = materialize(
        spark.range(50_000).select(col("id").alias("user"), -col("id"))
    )
    batch_df = create_df(
        spark, [(1, 7), (2, 7), (3, None), (4, 60_000)], "id bigint, user bigint"
    )

    def run_lookup(**options) -> tuple[list[tuple], int]:
        with shuffled_rows(spark) as shuffle_counts:
            rows = collect_sorted_tuples(
                lookup(
                    batch_df, users_df, on="user", spread_by="id", how=how, **options
                )
            )
        return rows, sum(shuffle_counts)

    (full_result, full_shuffled), (filtered_result, filtered_shuffled) = (
        run_lookup(),
        run_lookup(row_count=4),
    )
    assert (
        filtered_result == full_result
        and filtered_shuffled < 50 < 50_000 < full_shuffled
    )
