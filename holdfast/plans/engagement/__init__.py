"""Engagement jobs: active learners, study sessions, courses and notifications."""

from holdfast.plans.engagement.audience import (
    approx_active_users,
    rolling_active_users,
    star_engagement_rollup,
)
from holdfast.plans.engagement.courses import (
    course_language_pairs,
    first_course_attribution,
    language_pair_engagement,
)
from holdfast.plans.engagement.notifications import (
    notification_count_histogram,
    notification_funnel,
    notification_next_day_effect,
    notification_session_attribution,
    notifications_per_user,
)

__all__ = [
    "approx_active_users",
    "course_language_pairs",
    "first_course_attribution",
    "language_pair_engagement",
    "notification_count_histogram",
    "notification_funnel",
    "notification_next_day_effect",
    "notification_session_attribution",
    "notifications_per_user",
    "rolling_active_users",
    "star_engagement_rollup",
]
