"""Churn risk and notification uplift models for currently active users.

Both models train on every historical period whose outcome is already known. A user's features
cover study activity in the 360 days up to the scoring day, and sessions and notifications in the
30 days up to it, so no future data can leak into a feature.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    ceil,
    col,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from holdfast.functions.dates import day_of, is_in_date_range
from holdfast.functions.day_masks import (
    count_days,
    collect_day_masks,
    slice_mask,
    first_day_in_mask,
    slice_mask_array,
)
from holdfast.functions.numbers import clamp, indicator
from holdfast.operators.ordered import number_rows
from holdfast.plans.models.training import (
    area_under_roc,
    is_test_user,
    training_set,
    with_probability,
)
from holdfast.plans.retention.activity import filter_active_reports
from holdfast.policy import CHURNED_AFTER_DAYS, CUTOFF_DATE, HISTORY_START
from holdfast.runtime import materialize, new_scratch_folder
from holdfast.schemas import (
    DAILY_ACTIVITY,
    EVENT_TIME_COLUMNS,
    NOTIFICATIONS,
    SESSIONS,
    TableSpec,
)
from holdfast.sources import Sources, output_table

# Lookback windows for the behaviour features, in days.
WEEK, MONTH, TWO_MONTHS, YEAR = 7, 30, 60, 360

# A user lapses if they do not study for this many days after a scoring day.
LAPSE_DAYS = CHURNED_AFTER_DAYS + 1
# Length of the response window that follows a notification sent the day after a scoring day.
RESPONSE_DAYS = 3
UPLIFT_HORIZON = 1 + RESPONSE_DAYS

# Sessions below this accuracy percentage count towards the `struggled` mask.
LOW_ACCURACY = 70

REGULARISATION = 0.003


def build_user_calendars(sources: Sources, end_date: date, span_days: int) -> DataFrame:
    """Build per-user day bitmasks with enough history for scoring days up to `span_days` ago.

    Days are indexed backwards from `end_date`. Each table is aggregated to one row per user, so
    the shuffle does not grow with the number of scoring days.
    """

    def build_masks(
        spec: TableSpec, events: DataFrame, lookback: int, **conditions: Column
    ) -> DataFrame:
        time_col = EVENT_TIME_COLUMNS[spec.name]
        num_days = span_days + lookback
        masks = [
            collect_day_masks(when(condition, col("days_ago")), num_days).alias(name)
            for name, condition in conditions.items()
        ]
        return (
            events.filter(
                is_in_date_range(time_col, end_date - timedelta(num_days - 1), end_date)
            )
            .withColumn("days_ago", datediff(lit(end_date), day_of(time_col)))
            .groupBy("user_id")
            .agg(*masks)
        )

    reports = filter_active_reports(sources["daily_activity"])
    notifications = sources["notifications"]
    match_all = lit(True)
    is_low_accuracy = col("accuracy_percentage") < LOW_ACCURACY
    activity_masks = build_masks(DAILY_ACTIVITY, reports, YEAR, studied=match_all)
    session_masks = build_masks(
        SESSIONS, sources["sessions"], MONTH, struggled=is_low_accuracy
    )
    notification_masks = build_masks(
        NOTIFICATIONS, notifications, MONTH, notified=match_all, opened=col("opened")
    )
    users = sources["users"].select(
        "user_id", "signup_date", "plus_subscribed", "email_verified"
    )
    return (
        activity_masks.join(users, "user_id")
        .join(session_masks, "user_id", "left")
        .join(notification_masks, "user_id", "left")
    )


def build_behaviour_features(
    sources: Sources, scoring_dates: Sequence[date], horizon: int
) -> DataFrame:
    """Return one feature row per `scoring_day` and user who studied in the month up to that day.

    `inputs` holds the features as of the scoring day. Later events are in separate columns:
    `notified_next_day`, and `active_after`, a bitmask of the next `horizon` days indexed backwards
    from the end of the horizon.
    """
    end_date = max(scoring_dates) + timedelta(horizon)
    calendars = materialize(
        build_user_calendars(sources, end_date, (end_date - min(scoring_dates)).days)
    )
    days_ago = explode(lit([(end_date - day).days for day in scoring_dates]))
    return behaviour_features_from_calendars(
        calendars.withColumn("days_ago", days_ago), end_date, horizon
    )


def behaviour_features_from_calendars(
    calendars: DataFrame, end_date: date, horizon: int, *passthrough_cols: str
) -> DataFrame:
    """Compute the `build_behaviour_features` output from `build_user_calendars` rows.

    Each row needs a `days_ago` column giving its scoring day as an offset from `end_date`.
    """
    scoring_offset = col("days_ago")
    return (
        calendars.withColumns(
            {
                "scoring_day": date_sub(lit(end_date), scoring_offset),
                "studied": slice_mask_array("studied", scoring_offset, TWO_MONTHS),
                "days_in_year": count_days("studied", scoring_offset, YEAR),
                "struggled": slice_mask_array("struggled", scoring_offset, MONTH),
                "notified": slice_mask_array("notified", scoring_offset, MONTH),
                "opened": slice_mask_array("opened", scoring_offset, MONTH),
                "notified_next_day": slice_mask_array("notified", scoring_offset - 1, 1)
                == 1,
                "active_after": slice_mask_array(
                    "studied", scoring_offset - horizon, horizon
                ),
            }
        )
        .filter(slice_mask("studied", 0, MONTH) != 0)
        .withColumn("inputs", array(*_feature_columns()))
        .select(
            "user_id",
            "scoring_day",
            "inputs",
            "notified_next_day",
            "active_after",
            *passthrough_cols
        )
    )


def _feature_columns() -> list[Column]:
    active_days_in_month = bit_count(slice_mask("studied", 0, MONTH))
    idle_days = first_day_in_mask(col("studied"))
    observed_days = clamp(datediff("scoring_day", "signup_date"), 0, YEAR)
    study_rate = col("days_in_year") / (
        greatest(observed_days - idle_days, lit(0)) + WEEK
    )
    numeric_features = [
        idle_days,
        # Expected study days missed since the last active day, based on the user's study rate.
        idle_days * study_rate,
        bit_count(slice_mask("studied", 0, WEEK)),
        active_days_in_month,
        bit_count(slice_mask("studied", MONTH, MONTH)),
        col("days_in_year"),
        observed_days,
        bit_count("struggled") / active_days_in_month,
        bit_count("notified"),
        bit_count("opened"),
    ]
    return [
        *map(log1p, numeric_features),
        indicator("plus_subscribed"),
        indicator("email_verified"),
    ]


def scoring_days(
    end_date: date,
    step_days: int,
    periods: int | None = None,
    since: date = HISTORY_START,
) -> list[date]:
    """Return `end_date` and earlier dates at intervals of `step_days`, in descending order.

    Goes back `periods` intervals if given, otherwise as far as `since`.
    """
    if periods is None:
        periods = max((end_date - since).days // step_days, 0)
    return [end_date - timedelta(step_days * i) for i in range(periods + 1)]


def _fit_logistic_model(
    examples: DataFrame, label_col: str
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on `label_col`, or return None if either class is missing."""
    row_count, positive_count = examples.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return None
    return LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(
        training_set(examples, label_col)
    )


def churn_early_warning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_day: date = CUTOFF_DATE - timedelta(LAPSE_DAYS),
    training_periods: int | None = None,
    since: date = HISTORY_START,
) -> DataFrame:
    """Predict each currently active user's risk of not studying in the next 31 days.

    The model trains on all 31-day periods between `since` and the scoring day, or on only the
    latest `training_periods`. The `lapsed` output is the observed outcome, used only for the AUC
    in `lapse_model_quality`. That table also records whether a model could be fitted.
    """
    output = output or new_scratch_folder(spark, "early-warning")
    scoring_dates = scoring_days(scoring_day, LAPSE_DAYS, training_periods, since)
    features = build_behaviour_features(
        Sources(spark, data_dir), scoring_dates, LAPSE_DAYS
    )
    examples = features.withColumn("lapsed", col("active_after") == 0)
    model = _fit_logistic_model(
        examples.filter(col("scoring_day") < scoring_day), "lapsed"
    )

    current = examples.filter(col("scoring_day") == scoring_day)
    risks_table = output_table(spark, output, "lapse_risks")
    risks_table.replace(
        with_probability(current, model, "risk").select("user_id", "lapsed", "risk")
    )
    metrics = area_under_roc(risks_table.read(), "lapsed", "risk")
    output_table(spark, output, "lapse_model_quality").replace(
        metrics.withColumn("model_fitted", lit(model is not None))
    )
    return risks_table.read()


def notification_uplift_targeting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_day: date = CUTOFF_DATE,
    training_periods: int | None = None,
    since: date = HISTORY_START,
) -> DataFrame:
    """Rank active users by the predicted uplift in study probability from a next-day notification.

    A single model predicts study in the three days after the notification day, for both notified
    and non-notified users. It trains on all four-day periods from `since` on, or on only the latest
    `training_periods`. Its features are recent behaviour, a treatment indicator and their
    interactions. `uplift` is the difference between a user's treatment and control predictions. It
    is causal only to the extent that recent behaviour explains who was notified.

    The ranking is written to `uplift_targets`; ranks are null unless `model_fitted`. A fifth of the
    users are held out, and `uplift_by_decile` compares their predicted and observed uplift.
    """
    scoring_dates = scoring_days(scoring_day, UPLIFT_HORIZON, training_periods, since)
    examples = build_behaviour_features(
        Sources(spark, data_dir), scoring_dates, UPLIFT_HORIZON
    )
    is_historical = col("scoring_day") < scoring_day
    return rank_by_uplift(
        examples.filter(is_historical), examples.filter(~is_historical), output
    )


def rank_by_uplift(
    history: DataFrame, current: DataFrame, output: str | None
) -> DataFrame:
    """Fit an uplift model on `history`, then rank the `current` users and write the results.

    Both inputs have the columns returned by `build_behaviour_features`.
    """
    spark = history.sparkSession
    output = output or new_scratch_folder(spark, "uplift")
    history, current = (
        df.withColumnRenamed("inputs", "behaviour") for df in (history, current)
    )

    def with_treatment(df: DataFrame, notified: Column) -> DataFrame:
        behaviour = col("behaviour")
        interactions = when(notified, behaviour).otherwise(
            lit([0.0] * len(_feature_columns()))
        )
        treatment = when(notified, lit([1.0])).otherwise(lit([0.0]))
        return df.withColumn("inputs", concat(behaviour, interactions, treatment))

    responded = slice_mask("active_after", 0, RESPONSE_DAYS) != 0
    history = history.withColumn("studied", responded)
    model = _fit_logistic_model(
        with_treatment(history.filter(~is_test_user()), col("notified_next_day")),
        "studied",
    )

    def score_and_rank(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        scenarios = {"chance_if_notified": True, "chance_if_left_alone": False}
        for name, notified in scenarios.items():
            df = with_probability(with_treatment(df, lit(notified)), model, name)
        uplift = col("chance_if_notified") - col("chance_if_left_alone")
        scored = materialize(
            df.select(*passthrough_cols, *scenarios, uplift.alias("uplift"))
        )
        return number_rows(
            scored,
            "target_rank",
            order_by=[-col("uplift"), *passthrough_cols],
            rescan=True,
        )

    test_set = history.filter(is_test_user())
    test_set = score_and_rank(
        test_set, "user_id", "scoring_day", "notified_next_day", "studied"
    )
    output_table(spark, output, "uplift_by_decile").replace(_uplift_by_decile(test_set))

    ranked_users = score_and_rank(current, "user_id")
    is_fitted = lit(model is not None)
    output_cols = {
        "target_rank": when(is_fitted, col("target_rank")),
        "model_fitted": is_fitted,
    }
    targets_table = output_table(spark, output, "uplift_targets")
    targets_table.replace(ranked_users.withColumns(output_cols))
    return targets_table.read()


def _uplift_by_decile(ranked: DataFrame) -> DataFrame:
    """Compare predicted and observed uplift for each decile of the ranking."""
    notified = col("notified_next_day")
    studied = col("studied").cast("int")
    observed_uplift = avg(when(notified, studied)) - avg(when(~notified, studied))
    decile = ceil(10 * col("target_rank") / max(ranked.count(), 1)).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("user_periods"),
        count_if(notified).alias("notified"),
        avg("uplift").alias("predicted_uplift"),
        observed_uplift.alias("observed_uplift"),
    )
