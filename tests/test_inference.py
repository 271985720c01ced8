import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from holdfast.operators import inference
from holdfast.plans import exploration
from tests.support import create_df, run_sql, read_reference_sql, collect_sorted_tuples


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


def create_groups_df(spark, *groups):
    rows = [(i, value) for i, values in enumerate(groups) for value in values]
    return create_df(spark, [*rows, (None, 5.0), (0, None)], "g int, v double")


def run_two_sample_test(test_fn, spark, high, low):
    return tuple(
        test_fn(create_groups_df(spark, high, low), col("g") == 0, "v").first()
    )


def run_chi_square_test(spark, counts):
    observations = [
        (str(i), j)
        for i, row in enumerate(counts)
        for j, n in enumerate(row)
        for _ in range(n)
    ]
    df = create_df(spark, observations, "segment string, outcome int").withColumn(
        "attribute", lit("a")
    )
    return tuple(inference.chi_square(df, "outcome", range(len(counts[0]))).first())[1:]


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([(0, 0, 0, 1), (0, 1, 1, 1), (0, 0, 1, 1)], (12, 3, 2, 9, 0.9, 0.440235)),
        ([(0, 1)], (2, 1, 0, 1, None, None)),
        ([(0,), (1,)], (2, 2, 1, 0, None, None)),
        ([(0, 0), (1, 1)], (4, 2, 1, 2, None, None)),
    ],
)
def test_anova(spark, groups, expected):
    result_df = inference.anova(create_groups_df(spark, *groups), "g", col("v"))
    assert tuple(result_df.first()) == approx(expected)


@pytest.mark.parametrize(
    ("high", "low", "expected"),
    [
        (
            (40, 55, 55, 70, 90),
            (31, 40, 45, 55),
            (5, 4, 62, 42.75, 1.958964, 6.268706, 0.095773),
        ),
        ((1,), (2, 3), (1, 2, 1, 2.5, None, None, None)),
        ((1, 1), (2, 2), (2, 2, 1, 2, None, None, None)),
    ],
)
def test_welch(spark, high, low, expected):
    assert run_two_sample_test(inference.welch_t_test, spark, high, low) == approx(
        expected
    )


@pytest.mark.parametrize(
    ("high", "low", "expected"),
    [
        ((40, 55, 55, 70, 90), (31, 40, 45, 55), (5, 4, 16.5, 1.501304, 0.133277)),
        ((), (1, 2), (0, 2, 0, None, None)),
        ((3, 3), (3,), (2, 1, 1, None, None)),
    ],
)
def test_mann_whitney(spark, high, low, expected):
    assert run_two_sample_test(inference.mann_whitney, spark, high, low) == approx(
        expected
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([(10, 20), (20, 10)], (60, 1, 5.4, 0.020137)),
        ([(4, 0, 0), (0, 2, 2)], (8, 2, 8.0, math.exp(-4))),
        ([(3, 0), (2, 0)], (5, 0, None, None)),
    ],
)
def test_chi_square(spark, counts, expected):
    assert run_chi_square_test(spark, counts) == approx(expected)


def test_correlation_is_null_for_constant_column(spark):
    correlation_df = inference.pearson_correlation(
        create_groups_df(spark, (1, 2, 3)), col("g"), col("v")
    )
    assert collect_sorted_tuples(correlation_df) == [(3, None)]


def upper_tail(log_density, statistic: float) -> float:
    """Numerically integrate the upper-tail probability over the square root of the statistic."""
    sqrt_x = np.linspace(math.sqrt(statistic), math.sqrt(statistic) + 200, 2_000_001)
    return float(np.trapezoid(np.exp(log_density(sqrt_x**2)) * 2 * sqrt_x, sqrt_x))


def f_tail(statistic: float, d1: float, d2: float) -> float:
    log_norm = math.lgamma((d1 + d2) / 2) - math.lgamma(d1 / 2) - math.lgamma(d2 / 2)

    def log_density(x):
        ratio = d1 * x / d2
        return (
            log_norm
            + d1 / 2 * np.log(ratio)
            - np.log(x)
            - (d1 + d2) / 2 * np.log1p(ratio)
        )

    return upper_tail(log_density, statistic)


def chi_square_tail(statistic: float, dof: int) -> float:
    def log_density(x):
        return (
            (dof / 2 - 1) * np.log(x / 2) - x / 2 - math.log(2) - math.lgamma(dof / 2)
        )

    return upper_tail(log_density, statistic) if statistic else 1.0


@pytest.fixture(scope="module")
def exposure_groups(awkward):
    users = run_sql(read_reference_sql(exploration.notification_exposure), awkward)
    valid_users = [user for user in users if user["retention_days"] is not None]
    return [
        np.array(
            [
                user["retention_days"]
                for user in valid_users
                if user["exposure"] == level
            ]
        )
        for level in ("high", "low")
    ]


def test_welch_job_matches_reference_formula(spark, awkward, exposure_groups):
    high, low = exposure_groups
    v_high, v_low = (group.var(ddof=1) / len(group) for group in exposure_groups)
    t = (high.mean() - low.mean()) / math.sqrt(v_high + v_low)
    dof = (v_high + v_low) ** 2 / (
        v_high**2 / (len(high) - 1) + v_low**2 / (len(low) - 1)
    )
    expected = (
        len(high),
        len(low),
        high.mean(),
        low.mean(),
        t,
        dof,
        f_tail(t * t, 1, dof),
    )
    assert tuple(
        exploration.welch_retention_by_exposure(spark, awkward).first()
    ) == approx(expected)


def test_mann_whitney_job_matches_pairwise_comparison(
    spark, large, awkward, exposure_groups
):
    high, low = exposure_groups
    n = len(high) + len(low)
    n_pairs = len(high) * len(low)
    u = (np.sign(high[:, None] - low).sum() + n_pairs) / 2
    tie_term = sum(t**3 - t for t in Counter([*high, *low]).values())
    z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(
        n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    expected = (len(high), len(low), u, z, min(1, math.erfc(z / math.sqrt(2))))
    result_df = exploration.mann_whitney_retention_by_exposure(spark, awkward)
    assert tuple(result_df.first()) == approx(expected)


def group_flags_by(attribute: str, source_dir: str) -> list[np.ndarray]:
    groups = run_sql(
        f"""SELECT list(churn_flag::INT) AS flags FROM users JOIN churn_labels USING (user_id)
            WHERE churn_flag IS NOT NULL AND {attribute} IS NOT NULL GROUP BY {attribute}""",
        source_dir,
    )
    return [np.array(group["flags"]) for group in groups]


def test_anova_job_matches_reference_formula(spark, awkward):
    groups = group_flags_by("learning_motivation", awkward)
    all_flags = np.concatenate(groups)
    n, k = len(all_flags), len(groups)
    ss_within = sum(len(group) * group.var() for group in groups)
    f = (n * all_flags.var() - ss_within) / (k - 1) / (ss_within / (n - k))
    expected = (n, k, k - 1, n - k, f, f_tail(f, k - 1, n - k))
    assert tuple(
        exploration.anova_churn_by_motivation(spark, awkward).first()
    ) == approx(expected)


def test_chi_square_job_matches_full_contingency_table(spark, awkward):
    results = collect_sorted_tuples(exploration.chi_square_churn(spark, awkward))
    assert [result[0] for result in results] == ["country", "gender", "plus_subscribed"]
    for attribute, *result in results:
        observed = np.array(
            [
                np.bincount(flags, minlength=2)
                for flags in group_flags_by(attribute, awkward)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        dof = len(observed) - 1
        deviations = np.maximum(abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
        statistic = (deviations**2 / expected).sum()
        assert result == approx(
            [observed.sum(), dof, statistic, chi_square_tail(statistic, dof)]
        )


def test_chi_square_job_reports_every_attribute_for_empty_input(spark, empty):
    results = collect_sorted_tuples(
        exploration.chi_square_churn(spark, empty).drop("attribute")
    )
    assert results == [(0, 0, None, None)] * 3
