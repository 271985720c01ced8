"""Compare deterministic model fits with reference implementations over the full dataset."""

import math
from datetime import datetime

import numpy as np
import pytest
from holdfast.operators.regression import fit_decay, fit_logistic
from holdfast.plans import models
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_sources,
)

USER_HISTORY_SQL = """
    SELECT user_id, DATE '2025-08-31' - signup_date AS tenure, churn_flag,
           plus_subscribed IS TRUE AS plus, email_verified IS TRUE AS verified,
           ARRAY(SELECT DISTINCT activity_date - signup_date FROM daily_activity a
                 WHERE a.user_id = users.user_id AND lessons_completed > 0) AS active,
           ARRAY(SELECT sent_date::DATE - signup_date FROM notifications n
                 WHERE n.user_id = users.user_id) AS notified
    FROM users LEFT JOIN churn_labels USING (user_id)
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward):
    return data_dir("sf0.01") if request.param == "sample" else awkward


def count_days_in_range(days: list[int], first_day: int, last_day: int) -> int:
    return sum(first_day <= day <= last_day for day in days)


def fit_ridge_logistic(
    features: list[list[float]], labels: list[bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and probabilities, fitted using a fixed upper bound on the Hessian."""
    x = np.array([[1.0, *row] for row in features])
    y = np.array(labels, dtype=float)
    ridge = np.diag([0.0] + [1.0] * len(features[0]))
    beta = np.zeros(len(ridge))
    inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + ridge)
    for _ in range(5000):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= inv_hessian_bound @ (x.T @ (p - y) + ridge @ beta)
    return beta, p


def test_odds_ratios_match_reference_fit(spark, folder):
    users = [
        user
        for user in run_sql(USER_HISTORY_SQL, folder)
        if user["churn_flag"] is not None
    ]
    features = [
        [
            u["plus"],
            u["verified"],
            *[
                math.log1p(count_days_in_range(u[k], 0, 29))
                for k in ("active", "notified")
            ],
        ]
        for u in users
    ]
    beta, _ = fit_ridge_logistic(features, [user["churn_flag"] for user in users])
    terms = [
        "intercept",
        "plus_subscribed",
        "email_verified",
        "early_active_days",
        "early_notifications",
    ]
    expected = [
        {"term": t, "odds_ratio": math.exp(b), "n": len(users)}
        for t, b in zip(terms, beta)
    ]
    assert_same_rows(collect_dicts(models.churn_odds_model(spark, folder)), expected)


def test_streak_effect_matches_inverse_propensity_weighting(spark, folder):
    users = [user for user in run_sql(USER_HISTORY_SQL, folder) if user["tenure"] >= 37]
    treated = np.array(
        [count_days_in_range(user["notified"], 7, 13) > 0 for user in users]
    )
    _, propensity = fit_ridge_logistic(
        [
            [count_days_in_range(u["active"], 0, 6), u["plus"], u["verified"]]
            for u in users
        ],
        treated,
    )
    activity_patterns = [
        "".join("x" if d in user["active"] else " " for d in range(8, 38))
        for user in users
    ]
    streaks = [
        max(map(len, pattern.split()), default=0) for pattern in activity_patterns
    ]
    means = [
        np.average(streaks, weights=w)
        for w in (treated / propensity, ~treated / (1 - propensity))
    ]
    expected = (treated.sum(), (~treated).sum(), *means, means[0] / means[1])
    effect = models.notification_streak_effect(spark, folder).first()
    assert tuple(effect) == pytest.approx(expected)


def test_logistic_fit_converges_on_billions_of_separable_rows(spark):
    counts_df = create_df(
        spark, [(0.0, 0, 10**9), (1.0, 10**9, 10**9)], "x double, y bigint, n bigint"
    )
    coefficients = fit_logistic(counts_df, ["x"], "y", "n")
    assert coefficients["x"] == pytest.approx(-2 * coefficients["intercept"])
    assert coefficients["x"] == pytest.approx(
        10**9 / (1 + math.exp(-coefficients["intercept"]))
    )


def test_models_return_null_for_single_class_labels(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, users=[{}, {}], churn_labels=[{"churn_flag": True}]
    )
    assert set(
        collect_sorted_tuples(
            models.churn_odds_model(spark, source_dir), "odds_ratio", "n"
        )
    ) == {(None, 1)}
    assert collect_sorted_tuples(
        models.notification_streak_effect(spark, source_dir)
    ) == [(0, 2, None, None, None)]


def test_decay_fit_matches_sufficient_statistics(spark, folder):
    histories = run_sql(USER_HISTORY_SQL, folder)
    fits = models.activity_decay_fit(spark, folder).collect()
    assert sorted(fit.churn_flag for fit in fits) == [False, True]
    for fit in fits:
        users = [user for user in histories if user["churn_flag"] is fit.churn_flag]
        t = np.concatenate([np.arange(user["tenure"] + 1) for user in users])
        active_days = [
            d for user in users for d in user["active"] if 0 <= d <= user["tenure"]
        ]
        fitted = fit.initial_rate * np.exp(-fit.decay_per_day * t)
        assert (fit.user_days, fit.active_days) == (len(t), len(active_days))
        assert (fitted.sum(), fitted @ t) == pytest.approx(
            (len(active_days), sum(active_days)), rel=1e-10
        )


def test_decay_fit_returns_null_without_finite_solution(spark):
    degenerate_rows = [
        ("never", 5, 0, 1),
        ("first", 0, 1, 0),
        ("first", 5, 0, 1),
        ("last", 5, 1, 1),
        ("new", 0, 1, 1),
    ]
    rising_rows = [("rising", 0, 1, 0), ("rising", 1, 2, 4)]
    days_df = create_df(
        spark,
        degenerate_rows + rising_rows,
        "g string, t int, events bigint, leaving bigint",
    )
    fits = {
        row.g: (row.initial_rate, row.decay_per_day)
        for row in fit_decay(days_df, "g").collect()
    }
    assert fits.pop("rising") == pytest.approx((0.25, -math.log(2)))
    assert list(fits.values()) == [(None, None)] * 4


def test_kmeans_segments_converge_and_are_deterministic(spark, folder):
    learners = sorted(
        collect_dicts(models.learner_segments(spark, folder)),
        key=lambda row: row["user_id"],
    )
    is_committed = np.array(
        [learner.pop("segment") == "committed" for learner in learners]
    )
    features_sql = """
        SELECT user_id, count(*) AS session_count,
               avg(date_diff('microsecond', session_start, session_end) / 6e7) AS mean_minutes,
               avg(exercises_completed) AS mean_exercises, avg(accuracy_percentage) AS mean_accuracy
        FROM sessions
        WHERE user_id IS NOT NULL AND session_end >= session_start
          AND exercises_completed IS NOT NULL AND isfinite(accuracy_percentage)
        GROUP BY user_id"""
    assert_same_rows(learners, run_sql(features_sql, folder))

    points = np.array([list(learner.values())[1:] for learner in learners])
    points[:, 0] = np.log(points[:, 0])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(mask: np.ndarray) -> np.ndarray:
        return ((points - points[mask].mean(axis=0)) ** 2).sum(axis=1)

    def inertia(mask: np.ndarray) -> float:
        return np.where(mask, squared_distances(mask), squared_distances(~mask)).sum()

    assert points[is_committed, 0].mean() > points[~is_committed, 0].mean()
    assert (
        (squared_distances(is_committed) < squared_distances(~is_committed))
        == is_committed
    ).mean() >= 0.99
    assert inertia(is_committed) <= min(inertia(feature > 0) for feature in points.T)
    rerun_rows = collect_sorted_tuples(
        models.learner_segments(spark, folder), "user_id", "segment"
    )
    assert [
        segment == "committed" for _, segment in rerun_rows
    ] == is_committed.tolist()


def test_identical_learners_share_one_segment(spark, tmp_path):
    session_end = datetime(2025, 1, 1, 0, 10)
    session = {
        "session_end": session_end,
        "exercises_completed": 3,
        "accuracy_percentage": 70.1,
    }
    source_dir = write_sources(
        tmp_path, sessions=[session | {"user_id": n % 3} for n in range(9)]
    )
    assert (
        collect_sorted_tuples(models.learner_segments(spark, source_dir), "segment")
        == [("casual",)] * 3
    )
