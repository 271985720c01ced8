"""Features, churn models and notification effect estimates."""

from holdfast.plans.models.effects import (
    activity_decay_fit,
    churn_odds_model,
    notification_streak_effect,
)
from holdfast.plans.models.feature_refresh import user_features_refresh
from holdfast.plans.models.outlook import (
    churn_early_warning,
    notification_uplift_targeting,
)
from holdfast.plans.models.segments import learner_segments
from holdfast.plans.models.trials import (
    notification_trial_readout,
    notification_trial_targeting,
)

__all__ = [
    "activity_decay_fit",
    "churn_early_warning",
    "churn_odds_model",
    "learner_segments",
    "notification_streak_effect",
    "notification_trial_readout",
    "notification_trial_targeting",
    "notification_uplift_targeting",
    "user_features_refresh",
]
