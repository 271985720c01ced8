"""Explanatory models for churn odds, activity decay and the causal effect of notifications."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lit,
    log1p,
    try_divide,
    when,
)

from holdfast.functions.dates import day_of
from holdfast.functions.day_masks import all_days, day_bit, slice_mask, longest_streak
from holdfast.functions.numbers import indicator, total
from holdfast.operators.frames import make_struct, union_all
from holdfast.operators.regression import (
    INTERCEPT,
    fit_decay,
    fit_logistic,
    log_odds,
    sigmoid,
)
from holdfast.plans.exploration.churn_segments import labelled_users
from holdfast.plans.retention.activity import (
    active_days,
    filter_first_days_after_signup,
)
from holdfast.policy import CUTOFF_DATE
from holdfast.runtime import materialize
from holdfast.sources import Sources

FIRST_MONTH = range(0, 30)

# Baseline, treatment and outcome windows, in days since signup.
BASELINE_DAYS = range(0, 7)
TREATMENT_DAYS = range(7, 14)
OUTCOME_DAYS = range(8, 38)


def _with_early_history(
    users: DataFrame,
    sources: Sources,
    activity_window_days: int,
    notification_window: range,
) -> DataFrame:
    """Add a bitmask of `active` days since signup and a `notifications` count for the given window.

    Also encodes `plus_subscribed` and `email_verified` as 0/1 indicators.
    """
    activity = active_days(sources["daily_activity"])
    daily_sent_counts = (
        sources["notifications"]
        .groupBy("user_id", day_of("sent_date").alias("day"))
        .count()
    )
    activity_masks = (
        filter_first_days_after_signup(
            activity, "activity_date", sources["users"], activity_window_days
        )
        .groupBy("user_id")
        .agg(all_days(day_bit(col("day_no"))).alias("active"))
    )
    notification_counts = (
        filter_first_days_after_signup(
            daily_sent_counts, "day", sources["users"], notification_window.stop
        )
        .filter(col("day_no") >= notification_window.start)
        .groupBy("user_id")
        .agg(F.sum("count").alias("notifications"))
    )
    return (
        users.join(activity_masks, "user_id", "left")
        .join(notification_counts, "user_id", "left")
        .fillna(0, ["active", "notifications"])
        .withColumns(
            {flag: indicator(flag) for flag in ("plus_subscribed", "email_verified")}
        )
    )


def churn_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churn odds ratios for subscription, email verification and first-month engagement.

    The two engagement features are ln(1 + count). Users with identical features are aggregated
    into one row before fitting.
    """
    sources = Sources(spark, data_dir)
    users = labelled_users(sources).filter(col("churn_flag").isNotNull())
    covariate_patterns = materialize(
        _with_early_history(users, sources, len(FIRST_MONTH), FIRST_MONTH)
        .groupBy(
            "plus_subscribed",
            "email_verified",
            log1p(bit_count("active")).alias("early_active_days"),
            log1p("notifications").alias("early_notifications"),
        )
        .agg(count_if("churn_flag").alias("churned"), count("*").alias("users"))
    )
    features = covariate_patterns.drop("churned", "users").columns
    coefficients = fit_logistic(
        covariate_patterns, features, hits="churned", trials="users"
    )
    odds_ratios = [
        make_struct(
            term=term,
            odds_ratio=lit(coefficients and math.exp(coefficients[term])).cast(
                "double"
            ),
        )
        for term in (INTERCEPT, *features)
    ]
    return covariate_patterns.agg(total("users").alias("n")).select(
        inline(array(*odds_ratios)), "n"
    )


def notification_streak_effect(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Estimate the effect of a second-week notification on subsequent streak length.

    Users with high early engagement are notified more and would have longer streaks regardless.
    Inverse propensity weighting adjusts for this confounding, but only to the extent that
    first-week activity, subscription and email verification explain it.
    """
    sources = Sources(spark, data_dir)
    users = sources["users"].filter(date_add("signup_date", OUTCOME_DAYS[-1]) <= as_of)
    is_treated = col("notifications") > 0
    streak = longest_streak(slice_mask("active", OUTCOME_DAYS.start, len(OUTCOME_DAYS)))
    baseline = bit_count(slice_mask("active", BASELINE_DAYS.start, len(BASELINE_DAYS)))
    confounders = ["baseline_days", "plus_subscribed", "email_verified"]
    strata = materialize(
        _with_early_history(users, sources, OUTCOME_DAYS.stop, TREATMENT_DAYS)
        .withColumn("baseline_days", baseline)
        .groupBy(confounders)
        .agg(
            count("*").alias("users"),
            count_if(is_treated).alias("treated"),
            total(when(is_treated, streak)).alias("treated_streaks"),
            total(when(~is_treated, streak)).alias("control_streaks"),
        )
    )
    coefficients = fit_logistic(strata, confounders, hits="treated", trials="users")
    propensity = (
        sigmoid(log_odds(coefficients)) if coefficients else lit(None).cast("double")
    )
    treated_count = col("treated")
    control_count = col("users") - col("treated")

    def weighted_mean(
        sum_column: str, user_count: Column, probability: Column
    ) -> Column:
        return F.sum(col(sum_column) / probability) / F.sum(user_count / probability)

    return strata.agg(
        total(treated_count).alias("treated_users"),
        total(control_count).alias("control_users"),
        weighted_mean("treated_streaks", treated_count, propensity).alias(
            "treated_mean"
        ),
        weighted_mean("control_streaks", control_count, 1 - propensity).alias(
            "control_mean"
        ),
    ).withColumn("streak_ratio", try_divide("treated_mean", "control_mean"))


def activity_decay_fit(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Fit the exponential decay of study activity after signup, for churned and retained users.

    Inactive days are included in the fit, but are derived from tenure rather than expanded to rows.
    """
    sources = Sources(spark, data_dir)
    users = labelled_users(sources).filter(col("churn_flag").isNotNull())
    activity = active_days(sources["daily_activity"], as_of).join(users, "user_id")
    observations = [
        activity.select(
            "churn_flag", "signup_date", "activity_date", lit(True).alias("is_event")
        ),
        users.select(
            "churn_flag",
            "signup_date",
            lit(as_of).alias("activity_date"),
            lit(False).alias("is_event"),
        ),
    ]
    daily_counts = (
        union_all(observations)
        .withColumn("t", datediff("activity_date", "signup_date"))
        .filter(col("t") >= 0)
        .groupBy("churn_flag", "t")
        .agg(
            count_if("is_event").alias("events"),
            count_if(~col("is_event")).alias("leaving"),
        )
    )
    fits = fit_decay(daily_counts, "churn_flag")
    return fits.withColumnsRenamed({"exposure": "user_days", "events": "active_days"})
