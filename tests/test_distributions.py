import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from holdfast.operators import distributions, profile
from tests.support import (
    create_df,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)


def create_measures_df(spark, values):
    df = create_df(spark, [(value,) for value in values], "v double")
    return distributions.stack_measures(df, {"v": col("v")})


def count_values(spark, values):
    return distributions.value_counts(
        create_measures_df(spark, values), "value", ["measure"]
    )


def test_quartiles_are_interpolated(spark):
    stats_df = distributions.describe(
        count_values(spark, [1, 2, 3, 10, None, math.nan]), ["measure"]
    )
    assert collect_sorted_tuples(stats_df, "n", "q1", "median", "q3") == [
        (4, 1.75, 2.5, 4.75)
    ]


def test_describe_matches_numpy_with_skew_and_large_offset(spark, any_size):
    rng = random.Random(3)
    values = np.array([1e9] * 300 + [1e9 + rng.gauss(0, 5) for _ in range(601)])
    (row,) = distributions.describe(
        count_values(spark, values.tolist()), ["measure"]
    ).collect()
    expected = (
        901,
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert row[1:] == pytest.approx(expected, rel=1e-12)


def test_box_statistics(spark):
    stats_df = distributions.box_statistics(
        count_values(spark, [1, 2, 3, 4, 5, 100]), "measure"
    )
    assert collect_sorted_tuples(stats_df) == [("v", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)]


def test_groups_above_broadcast_threshold_are_not_broadcast(spark, large):
    values = [
        (group, group + v) for group in (*range(300), 0) for v in (1, 2, 3, 4, 100)
    ]
    df = create_df(spark, [*values, (None, 1)], "g int, v int")
    stats_df = distributions.box_statistics(
        distributions.value_counts(df, "v", ["g"]), "g"
    )
    assert "Broadcast" not in get_physical_plan(stats_df)
    assert collect_sorted_tuples(
        stats_df, "g", "median", "whisker_high", "outlier_count"
    ) == [(group, group + 3, group + 4, 1 if group else 2) for group in range(300)]


def test_median_split_assigns_median_to_low_group(spark):
    df = create_df(spark, [(1,), (2,), (2,), (9,), (None,)], "v int")
    split_df = distributions.median_split(df, "v", "median", "side")
    expected = [
        (None, 2.0, None),
        (1, 2.0, "low"),
        (2, 2.0, "low"),
        (2, 2.0, "low"),
        (9, 2.0, "high"),
    ]
    assert collect_sorted_tuples(split_df) == expected


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 5, 10], [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]),
        ([1, 1], [(0, 0.5, 1.0, 0), (1, 1.0, 1.5, 2)]),
        ([None, math.inf], []),
    ],
)
def test_histogram(spark, values, bins):
    assert (
        collect_sorted_tuples(
            distributions.histogram(create_measures_df(spark, values), 2).drop(
                "measure"
            )
        )
        == bins
    )


@pytest.mark.parametrize("outliers", [[], [-4000.0, 90_000.0]])
def test_density_curve_approximates_exact_kde(spark, outliers):
    values = np.append(np.random.default_rng(4).gamma(2, 5, 20_000), outliers)
    curve = sorted(
        distributions.density_curve(
            create_measures_df(spark, values.tolist()), 200
        ).collect()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    exact_density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert [row.x for row in curve] == pytest.approx(grid)
    assert {(row.n, round(row.bandwidth / bandwidth, 9)) for row in curve} == {
        (len(values), 1)
    }
    assert [row.density for row in curve] == pytest.approx(
        exact_density, abs=0.0005 * exact_density.max()
    )


def test_density_curve_is_empty_for_constant_values(spark):
    assert distributions.density_curve(
        create_measures_df(spark, [0.1, 0.1, 0.1, None]), 200
    ).isEmpty()


def test_profiles_columns_with_only_missing_values(spark):
    tables = {
        "t": create_df(
            spark, [(math.nan, 0.1, None)], "gap double, single double, text string"
        )
    }
    numeric_stats = {
        row["column_name"]: row
        for row in collect_dicts(profile.profile_numeric_columns(tables))
    }
    assert (numeric_stats["gap"]["n"], numeric_stats["gap"]["median"]) == (0, None)
    assert (numeric_stats["single"]["median"], numeric_stats["single"]["stddev"]) == (
        0.1,
        None,
    )
    assert collect_sorted_tuples(profile.profile_categorical_columns(tables)) == [
        ("t", "text", 0, 0, None, 0)
    ]
    null_counts = collect_sorted_tuples(
        profile.profile_nulls(tables), "column_name", "null_count"
    )
    assert null_counts == [("gap", 1), ("single", 0), ("text", 1)]
