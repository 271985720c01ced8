"""Retention jobs: churn labels, streaks, cohorts and lifecycles, derived from daily activity."""

from holdfast.plans.retention.cohorts import cohort_retention, monthly_cohort_matrix
from holdfast.plans.retention.labels import (
    churn_label_audit,
    churn_label_refresh,
    churn_label_repair,
    churn_labels_from_activity,
)
from holdfast.plans.retention.lifecycle import (
    inactivity_spells,
    lifecycle_transitions,
    retention_survival_curve,
)
from holdfast.plans.retention.streaks import (
    activity_streaks,
    dense_daily_activity,
    streaks_at_risk,
)

__all__ = [
    "activity_streaks",
    "churn_label_audit",
    "churn_label_refresh",
    "churn_label_repair",
    "churn_labels_from_activity",
    "cohort_retention",
    "dense_daily_activity",
    "inactivity_spells",
    "lifecycle_transitions",
    "monthly_cohort_matrix",
    "retention_survival_curve",
    "streaks_at_risk",
]
