"""Exploratory churn analysis: table profiles, churn by segment, and hypothesis tests."""

from holdfast.plans.exploration.churn_behaviour import (
    activity_with_churn,
    engagement_by_churn_reason,
    lessons_box_by_churn,
    premium_retention_lift,
)
from holdfast.plans.exploration.churn_segments import (
    anova_churn_by_motivation,
    bootstrap_churn_intervals,
    chi_square_churn,
    churn_demographics,
    churn_distribution,
    churn_rate_by_segment,
    gender_churn_contingency,
    top_churn_countries,
    users_in_top_churn_countries,
)
from holdfast.plans.exploration.exposure import (
    exposure_churn_correlation,
    mann_whitney_retention_by_exposure,
    notification_exposure,
    welch_retention_by_exposure,
)
from holdfast.plans.exploration.overview import (
    categorical_profile,
    null_profile,
    numeric_profile,
    session_preview,
    table_row_counts,
    timestamp_profile,
    user_sample_extract,
)
from holdfast.plans.exploration.report import exploration_report

__all__ = [
    "activity_with_churn",
    "anova_churn_by_motivation",
    "bootstrap_churn_intervals",
    "categorical_profile",
    "chi_square_churn",
    "churn_demographics",
    "churn_distribution",
    "churn_rate_by_segment",
    "engagement_by_churn_reason",
    "exploration_report",
    "exposure_churn_correlation",
    "gender_churn_contingency",
    "lessons_box_by_churn",
    "mann_whitney_retention_by_exposure",
    "notification_exposure",
    "null_profile",
    "numeric_profile",
    "premium_retention_lift",
    "session_preview",
    "table_row_counts",
    "timestamp_profile",
    "top_churn_countries",
    "user_sample_extract",
    "users_in_top_churn_countries",
    "welch_retention_by_exposure",
]
