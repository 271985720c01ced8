"""Check that approximate jobs match the exact results within their error bounds."""

import math
from bisect import bisect_left
from itertools import accumulate

import pytest

from holdfast.plans import engagement, exploration
from tests.support import data_dir, run_sql, collect_sorted_tuples

SESSION_VALUES_SQL = """
    SELECT * FROM (
        SELECT skill_practiced, accuracy_percentage,
               date_diff('microsecond', session_start, session_end) / 6e7 AS session_minutes
        FROM sessions
    ) UNPIVOT (v FOR measure IN (accuracy_percentage, session_minutes)) WHERE isfinite(v)
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward):
    return data_dir("sf0.01") if request.param == "sample" else awkward


def test_approx_active_users_are_within_five_percent(spark, folder):
    periods = run_sql(
        """SELECT name, count(DISTINCT user_id) AS users
           FROM daily_activity, unnest([activity_date::VARCHAR, strftime(activity_date, '%Y-%m'),
                                        strftime(activity_date, '%Y'), 'all']) periods (name)
           WHERE lessons_completed > 0 AND user_id IS NOT NULL GROUP BY name""",
        folder,
    )
    exact_counts = {period["name"]: period["users"] for period in periods}
    approx_counts = dict(engagement.approx_active_users(spark, folder).collect())
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def binomial_quantile(n: int, rate: float, p: float) -> float:
    pmf = (math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n + 1))
    return bisect_left(list(accumulate(pmf)), p) / n


def test_bootstrap_intervals_match_binomial_quantiles_and_are_deterministic(
    spark, folder
):
    intervals = collect_sorted_tuples(
        exploration.bootstrap_churn_intervals(spark, folder)
    )
    rates_df = exploration.churn_rate_by_segment(
        spark, folder, ["gender", "learning_motivation"]
    )
    assert [row[:4] for row in intervals] == collect_sorted_tuples(
        rates_df, "attribute", "segment", "user_count", "churn_rate"
    )
    for _, _, n, rate, *bounds in intervals:
        tolerance = (
            0.5 * math.sqrt(rate * (1 - rate) / n) + 1 / n if 0 < rate < 1 else 0
        )
        exact_bounds = [binomial_quantile(n, rate, p) for p in (0.025, 0.975)]
        assert bounds == pytest.approx(exact_bounds, abs=tolerance)
    assert intervals == collect_sorted_tuples(
        exploration.bootstrap_churn_intervals(spark, folder)
    )
