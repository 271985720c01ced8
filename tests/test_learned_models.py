"""Test trained models for accuracy on held-out users and for data leakage."""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from holdfast.plans import models
from holdfast.plans.models.outlook import scoring_days
from holdfast.policy import CUTOFF_DATE, HISTORY_START
from holdfast.schemas import APP_TABLES, EVENT_TIME_COLUMNS
from holdfast.sources import output_table
from tests.support import data_dir, read_rows, collect_sorted_tuples, write_sources


def auc(labels: list[bool], scores: list[float]) -> float:
    is_positive = np.array(labels)
    values = np.array(scores)
    return (np.sign(values[is_positive][:, None] - values[~is_positive]).mean() + 1) / 2


def read_sample_tables() -> dict[str, list[dict]]:
    return {spec.name: read_rows(data_dir("sf0.01"), spec.name) for spec in APP_TABLES}


@pytest.mark.parametrize("step", [4, 31])
def test_scoring_days_cover_full_history_unless_periods_is_set(step):
    days = scoring_days(CUTOFF_DATE, step)
    assert days[0] == CUTOFF_DATE and 0 <= (days[-1] - HISTORY_START).days < step
    assert scoring_days(CUTOFF_DATE, step, periods=2) == days[:3]


def test_early_warning_is_accurate_and_does_not_leak_future_data(spark, tmp_path):
    scoring_day = date(2025, 7, 31)
    tables = read_sample_tables()
    active_days = defaultdict(set)
    for row in tables["daily_activity"]:
        if (row["lessons_completed"] or 0) > 0:
            active_days[row["user_id"]].add((row["activity_date"] - scoring_day).days)
    active_user_ids = [
        user["user_id"]
        for user in tables["users"]
        if active_days[user["user_id"]] & set(range(-29, 1))
    ]

    output_dir = str(tmp_path / "out")
    predictions = collect_sorted_tuples(
        models.churn_early_warning(spark, data_dir("sf0.01"), output_dir)
    )
    assert [row[:2] for row in predictions] == [
        (u, not active_days[u] & set(range(1, 32))) for u in sorted(active_user_ids)
    ]
    measured_auc = auc([row[1] for row in predictions], [row[2] for row in predictions])
    assert measured_auc >= 0.70
    stored_metrics = (
        output_table(spark, output_dir, "lapse_model_quality").read().first()
    )
    assert stored_metrics.auc == pytest.approx(measured_auc)

    for name, column in EVENT_TIME_COLUMNS.items():
        tables[name] = [
            row
            for row in tables[name]
            if row[column].toordinal() <= scoring_day.toordinal()
        ]
    point_in_time_df = models.churn_early_warning(
        spark, write_sources(tmp_path / "past", **tables)
    )
    assert dict(
        collect_sorted_tuples(point_in_time_df, "user_id", "risk")
    ) == pytest.approx({u: risk for u, _, risk in predictions})


def test_uplift_identifies_users_who_respond_to_notifications(spark, tmp_path):
    # Synthetic data: notifications raise next-day activity for free users but not for paying users.
    rng = random.Random(6)
    users = [{"user_id": n, "plus_subscribed": n % 2 == 0} for n in range(200)]
    activity, notifications = [], []
    for user in users:
        for day in (CUTOFF_DATE - timedelta(n) for n in range(200)):
            activity_row = {
                "user_id": user["user_id"],
                "activity_date": day,
                "lessons_completed": 1,
            }
            if rng.random() < 0.12:
                activity.append(activity_row)
            if rng.random() < 0.1:
                notifications.append(
                    {
                        "user_id": user["user_id"],
                        "sent_date": datetime.combine(day, time(9)),
                    }
                )
                if not user["plus_subscribed"] and rng.random() < 0.8:
                    activity.append(
                        activity_row | {"activity_date": day + timedelta(1)}
                    )
    source_dir = write_sources(
        tmp_path, users=users, daily_activity=activity, notifications=notifications
    )

    output_dir = str(tmp_path / "out")
    models.notification_uplift_targeting(spark, source_dir, output_dir)
    targets_df = output_table(spark, output_dir, "uplift_targets").read()
    targets = collect_sorted_tuples(targets_df, "target_rank", "user_id", "uplift")
    ranks, user_ids, uplifts = map(np.array, zip(*targets))
    is_free = user_ids % 2 == 1
    assert (
        ranks.tolist() == list(range(1, len(ranks) + 1))
        and (np.diff(uplifts) <= 0).all()
    )
    assert auc(is_free, uplifts) > 0.95
    assert uplifts[is_free].mean() > 0.3 and abs(uplifts[~is_free].mean()) < 0.1

    deciles = sorted(
        output_table(spark, output_dir, "uplift_by_decile").read().collect()
    )
    observed_uplifts = [row.observed_uplift for row in deciles]
    assert [row.decile for row in deciles] == list(range(1, 11))
    assert (
        np.mean(observed_uplifts[:5]) > 0.3
        and abs(np.mean(observed_uplifts[5:])) < 0.15
    )


def test_trial_targeting_separates_treatment_effect_from_selection_bias(
    spark, tmp_path
):
    # Synthetic data: paying users are selected when they are about to study, regardless of their
    # random assignment. Free users are reactivated only if the notification is sent.
    rng = random.Random(7)
    users = [{"user_id": n, "plus_subscribed": n % 2 == 0} for n in range(200)]
    active_user_days, trials = set(), []
    for user_id in range(200):
        for day in (CUTOFF_DATE - timedelta(n) for n in range(200)):
            if rng.random() < 0.08:
                active_user_days.add((user_id, day))
            if rng.random() < 0.1:
                held_out = rng.choice([True, False] * 5 + [None])
                trials.append(
                    {"user_id": user_id, "trial_date": day, "held_out": held_out}
                )
                if (user_id % 2 == 0 or not held_out) and rng.random() < 0.8:
                    active_user_days.add((user_id, day + timedelta(3)))
    activity = [
        {"user_id": u, "activity_date": d, "lessons_completed": 1}
        for u, d in active_user_days
    ]
    source_dir = write_sources(
        tmp_path,
        users=users,
        daily_activity=activity,
        notification_trials=trials + trials[::3],
    )

    output_dir = str(tmp_path / "out")
    targets_df = models.notification_trial_targeting(spark, source_dir, output_dir)
    user_ids, uplifts = map(
        np.array, zip(*collect_sorted_tuples(targets_df, "user_id", "uplift"))
    )
    is_free = user_ids % 2 == 1
    assert set(user_ids) == {
        user_id
        for user_id, day in active_user_days
        if 0 <= (CUTOFF_DATE - day).days < 30
    }
    assert uplifts[is_free].mean() > 0.4 and abs(uplifts[~is_free].mean()) < 0.1

    eval_control_flags = [
        held_out
        for user_id, day, held_out in map(dict.values, trials)
        if user_id % 5 == 0
        and day <= CUTOFF_DATE - timedelta(3)
        and held_out is not None
        if any(
            (user_id, day - timedelta(lag)) in active_user_days for lag in range(1, 31)
        )
    ]
    deciles = sorted(
        output_table(spark, output_dir, "uplift_by_decile").read().collect()
    )
    assert sum(row.user_periods for row in deciles) == len(eval_control_flags)
    assert sum(row.notified for row in deciles) == eval_control_flags.count(False)
    observed_uplifts = [row.observed_uplift for row in deciles]
    assert (
        np.mean(observed_uplifts[:4]) > 0.4
        and abs(np.mean(observed_uplifts[6:])) < 0.15
    )


def test_trial_targeting_handles_edge_cases_and_empty_tables(spark, awkward, empty):
    targets = models.notification_trial_targeting(spark, awkward).collect()
    assert targets and all(-1 <= row.uplift <= 1 for row in targets)
    with pytest.warns(UserWarning, match="No model"):
        assert models.notification_trial_targeting(spark, empty).isEmpty()


def test_target_rank_is_null_without_fitted_model(spark, tmp_path):
    activity_row = {"user_id": 1, "activity_date": CUTOFF_DATE, "lessons_completed": 1}
    source_dir = write_sources(tmp_path, users=[{}], daily_activity=[activity_row])
    with pytest.warns(UserWarning, match="No model"):
        targets_df = models.notification_uplift_targeting(spark, source_dir)
    assert collect_sorted_tuples(
        targets_df, "user_id", "target_rank", "model_fitted"
    ) == [(1, None, False)]


def test_forecasts_handle_edge_cases_and_empty_tables(spark, awkward, empty):
    predictions = models.churn_early_warning(spark, awkward).collect()
    assert predictions and all(0 <= row.risk <= 1 for row in predictions)
    targets = models.notification_uplift_targeting(spark, awkward).collect()
    assert targets and all(-1 <= row.uplift <= 1 for row in targets)
    assert models.notification_uplift_targeting(spark, empty).isEmpty()
