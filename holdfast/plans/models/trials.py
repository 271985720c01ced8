"""Effect estimates and uplift targeting from the randomised notification hold-out."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from holdfast.functions.day_masks import DAYS_PER_MASK, all_days, day_bit
from holdfast.plans.models.outlook import (
    RESPONSE_DAYS,
    UPLIFT_HORIZON,
    behaviour_features_from_calendars,
    rank_by_uplift,
    build_user_calendars,
)
from holdfast.plans.retention.activity import filter_active_reports
from holdfast.policy import CUTOFF_DATE
from holdfast.runtime import materialize
from holdfast.sources import Sources

ARMS = ("sent", "held")


def aggregate_trial_outcomes(trials: DataFrame, activity: DataFrame) -> DataFrame:
    """Count each user's distinct trials and successes as `<arm>_trials` and `<arm>_successes`.

    A trial is a success if the user studies 1 to 3 days later. Trials and study days are combined
    as bitmasks in one aggregation to avoid a join.
    """
    arm = when(col("held_out"), "held").when(~col("held_out"), "sent")
    attribution_dates = array(
        *[date_sub("activity_date", n + 1) for n in range(RESPONSE_DAYS)]
    )
    events = trials.select("user_id", "trial_date", arm.alias("kind")).union(
        filter_active_reports(activity).select(
            "user_id", explode(attribution_dates), lit("studied")
        )
    )
    epoch_day = unix_date("trial_date")

    def build_mask(kind: str) -> Column:
        bit = day_bit(pmod(epoch_day, lit(DAYS_PER_MASK)))
        return all_days(when(col("kind") == kind, bit)).alias(kind)

    metric_masks = {f"{arm}_trials": col(arm) for arm in ARMS}
    metric_masks |= {
        f"{arm}_successes": col(arm).bitwiseAND(col("studied")) for arm in ARMS
    }
    return (
        events.groupBy("user_id", floor(epoch_day / DAYS_PER_MASK))
        .agg(*map(build_mask, (*ARMS, "studied")))
        .groupBy("user_id")
        .agg(
            *[F.sum(bit_count(mask)).alias(name) for name, mask in metric_masks.items()]
        )
        .filter(col("sent_trials") + col("held_trials") > 0)
    )


def notification_trial_readout(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Measure the causal lift of notifications on study, for all, paying and free users.

    Only trials whose three-day response window has ended by `as_of` are included. Each user takes
    part in many trials, so the standard error is clustered by user.
    """
    sources = Sources(spark, data_dir)
    has_ended = col("trial_date") <= as_of - timedelta(RESPONSE_DAYS)
    plan = when(col("plus_subscribed"), "plus").otherwise("free")
    users = sources["users"].select(
        "user_id", array(lit("all"), plan).alias("segments")
    )
    user_outcomes = materialize(
        aggregate_trial_outcomes(
            sources["notification_trials"].filter(has_ended), sources["daily_activity"]
        )
        .join(users, "user_id")
        .drop("user_id")
    ).withColumn("segment", explode("segments"))

    segment_rates = user_outcomes.groupBy("segment").agg(
        *[F.sum(f"{arm}_trials").alias(f"{arm}_size") for arm in ARMS],
        *[
            try_divide(F.sum(f"{arm}_successes"), F.sum(f"{arm}_trials")).alias(
                f"{arm}_rate"
            )
            for arm in ARMS
        ],
    )

    def compute_influence(arm: str) -> Column:
        residual = col(f"{arm}_successes") - col(f"{arm}_trials") * col(f"{arm}_rate")
        return try_divide(residual, f"{arm}_size")

    effect = col("sent_rate") - col("held_rate")
    std_error = sqrt(
        F.sum((compute_influence("sent") - compute_influence("held")) ** 2)
    )
    return (
        # Safe to broadcast: there are only three segments.
        user_outcomes.join(broadcast(segment_rates), "segment")
        .groupBy("segment")
        .agg(
            count("*").alias("user_count"),
            *[F.sum(f"{arm}_trials").alias(f"{arm}_trials") for arm in ARMS],
            *[F.max(f"{arm}_rate").alias(f"{arm}_rate") for arm in ARMS],
            F.max(effect).alias("effect"),
            F.max(try_divide(effect, "held_rate")).alias("lift"),
            when(count("*") > 1, std_error).alias("std_error"),
        )
    )


def notification_trial_targeting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_day: date = CUTOFF_DATE,
    since: date | None = None,
) -> DataFrame:
    """Rank active users by notification uplift estimated from the randomised hold-out.

    Uses the same model and output tables as `notification_uplift_targeting`, but treatment is
    randomly assigned, so the sender's selection criteria cannot confound the estimate.

    Trains on all distinct trials, or those from `since` on, that have a recorded assignment, a
    three-day response window ending by `scoring_day`, and a user who studied in the month before.
    """
    sources = Sources(spark, data_dir)
    end_date = scoring_day + timedelta(UPLIFT_HORIZON)
    first_trial = sources["notification_trials"].agg(F.min("trial_date"))
    since = since or first_trial.first()[0] or scoring_day
    span_days = (end_date - min(since, scoring_day)).days + 1
    calendars = materialize(build_user_calendars(sources, end_date, span_days))

    has_ended = col("trial_date").between(since, scoring_day - timedelta(RESPONSE_DAYS))
    pre_trial_offset = datediff(lit(end_date), "trial_date") + 1
    trials = sources["notification_trials"].filter(
        has_ended & col("held_out").isNotNull()
    )
    # Deduplication limits each user to one trial per arm and day of history.
    trials = trials.select(
        "user_id", pre_trial_offset.alias("days_ago"), "held_out"
    ).distinct()
    trial_calendars = calendars.join(trials, "user_id")
    history = behaviour_features_from_calendars(
        trial_calendars, end_date, UPLIFT_HORIZON, "held_out"
    )
    history = materialize(history.withColumn("notified_next_day", ~col("held_out")))

    current_calendars = calendars.withColumn("days_ago", lit(UPLIFT_HORIZON))
    return rank_by_uplift(
        history,
        behaviour_features_from_calendars(current_calendars, end_date, UPLIFT_HORIZON),
        output,
    )
