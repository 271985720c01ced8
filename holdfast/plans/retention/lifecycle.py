"""User lifecycle analysis: inactivity gaps, monthly state transitions and survival curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from holdfast.functions.dates import month_index
from holdfast.operators.frames import make_struct
from holdfast.operators.sequences import kaplan_meier
from holdfast.plans.retention.activity import active_periods
from holdfast.plans.retention.labels import with_observed_churn
from holdfast.policy import (
    CHURNED_AFTER_DAYS,
    CUTOFF_DATE,
    DORMANT_AFTER_DAYS,
    HISTORY_START,
)
from holdfast.sources import Sources


def find_inactivity_gaps(
    users: DataFrame, activity: DataFrame, period: Column, as_of: date
) -> DataFrame:
    """Find each user's inactivity gaps that cross a `period` boundary, from signup through `as_of`.

    A gap runs from `last_seen_date` (the signup date or an active day) to `return_date`, which is
    null for the final gap. `seen_before` is the start of the previous gap. Ignoring gaps within a
    period limits the shuffle to two dates per user and period.
    """
    periods = active_periods(activity, period, as_of).withColumnRenamed(
        "user_id", "active_user"
    )
    signup = col("signup_date")
    join_condition = (col("active_user") == col("user_id")) & (
        col("last_day") >= signup
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    user_periods = (
        users.filter(signup <= as_of)
        .join(periods, join_condition, "left")
        .withColumns(
            {
                "left": lag("last_day").over(user_window),
                "back": lead("first_day").over(user_window),
            }
        )
    )
    has_activity = col("last_day").isNotNull()
    gap_after_signup = make_struct(
        seen_before=signup,
        last_seen_date=signup,
        return_date=when(has_activity, greatest("first_day", signup)),
    )
    gap_after_period = make_struct(
        seen_before=coalesce("left", signup),
        last_seen_date=col("last_day"),
        return_date=col("back"),
    )
    gaps = array(
        when(col("left").isNull(), gap_after_signup),
        when(has_activity, gap_after_period),
    )
    return user_periods.select("user_id", signup, inline(gaps)).dropna(
        subset="last_seen_date"
    )


def inactivity_spells(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CUTOFF_DATE,
    idle_days: int = CHURNED_AFTER_DAYS,
) -> DataFrame:
    """Find every inactivity gap longer than `idle_days`, with the user's return date, if any."""
    sources = Sources(spark, data_dir)
    # These periods are short enough that every qualifying gap crosses a period boundary.
    period = floor(unix_date("activity_date") / (idle_days + 1))
    last_idle_day = coalesce(date_sub("return_date", 1), lit(as_of))
    return (
        find_inactivity_gaps(sources["users"], sources["daily_activity"], period, as_of)
        .select(
            "user_id",
            "last_seen_date",
            date_add("last_seen_date", idle_days + 1).alias("churn_date"),
            "return_date",
            datediff(last_idle_day, "last_seen_date").alias("idle_days"),
        )
        .filter(col("idle_days") > idle_days)
    )


def _lifecycle_state(as_of: Column, last_seen_col: str) -> Column:
    idle_days = datediff(as_of, last_seen_col)
    return (
        when(idle_days <= DORMANT_AFTER_DAYS, "active")
        .when(idle_days <= CHURNED_AFTER_DAYS, "dormant")
        .otherwise("churned")
    )


def _previous_month_end(date_col: str) -> Column:
    return date_sub(trunc(date_col, "month"), 1)


def lifecycle_transitions(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Count user transitions between new, active, dormant and churned at each month end."""
    sources = Sources(spark, data_dir)
    month = month_index("activity_date")
    prev_month_end = _previous_month_end("last_seen_date")
    entry_state = when(col("signup_date") > prev_month_end, "new").otherwise(
        _lifecycle_state(prev_month_end, "seen_before")
    )
    gap_end = coalesce("return_date", date_add(lit(as_of), 1))
    month_end_count = month_index(gap_end) - month_index("last_seen_date")
    # Pre-aggregate users with equivalent gaps before exploding each gap into one row per month.
    gap_counts = (
        find_inactivity_gaps(sources["users"], sources["daily_activity"], month, as_of)
        .filter(month_end_count > 0)
        .groupBy(
            "last_seen_date",
            month_end_count.alias("month_ends"),
            entry_state.alias("entry"),
        )
        .count()
    )
    month_end = col("month_end")
    prev_state = _lifecycle_state(_previous_month_end("month_end"), "last_seen_date")
    return (
        gap_counts.withColumn("step", explode(sequence(lit(0), col("month_ends") - 1)))
        .withColumn("month_end", last_day(add_months("last_seen_date", "step")))
        .filter(month_end >= since)
        .groupBy(
            month_end,
            when(col("step") == 0, col("entry"))
            .otherwise(prev_state)
            .alias("from_state"),
            _lifecycle_state(month_end, "last_seen_date").alias("to_state"),
        )
        .agg(F.sum("count").alias("user_count"))
    )


def retention_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Estimate Kaplan-Meier survival for paying and free users, censoring those not yet churned."""
    sources = Sources(spark, data_dir)
    users = sources["users"].filter(col("signup_date") <= as_of)
    tenures = with_observed_churn(users, sources["daily_activity"], as_of).select(
        when(col("plus_subscribed"), "plus").otherwise("free").alias("plan"),
        datediff(coalesce("churn_date", lit(as_of)), "signup_date").alias(
            "tenure_days"
        ),
        "churn_flag",
    )
    return kaplan_meier(tenures, "plan", "tenure_days", col("churn_flag")).select(
        "plan",
        "tenure_days",
        "at_risk",
        col("ended").alias("churned"),
        "censored",
        "survival",
    )
