"""Derive churn labels from activity, repair them with the business rule, and audit them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, datediff, ifnull, lit, when

from holdfast.operators.constraints import conform_to_schema
from holdfast.plans.retention.activity import with_last_active
from holdfast.policy import CHURNED_AFTER_DAYS, CUTOFF_DATE
from holdfast.runtime import new_scratch_folder
from holdfast.schemas import CHURN_LABELS
from holdfast.sources import Sources, output_table

REPAIRED = "repaired"


def with_observed_churn(
    users: DataFrame,
    activity: DataFrame,
    as_of: date,
    idle_days: int = CHURNED_AFTER_DAYS,
) -> DataFrame:
    """Add `churn_flag`, `churn_date` and `retention_days` to the columns of `with_last_active`.

    A user churns on the first date that is more than `idle_days` after they were last seen.
    """
    churn_date = date_add("last_seen_date", idle_days + 1)
    return with_last_active(users, activity, as_of).withColumns(
        {
            "churn_flag": churn_date <= as_of,
            "churn_date": when(churn_date <= as_of, churn_date),
            "retention_days": datediff("last_seen_date", "signup_date"),
        }
    )


def repair_labels(
    labels: DataFrame,
    users: DataFrame,
    as_of: date,
    idle_days: int = CHURNED_AFTER_DAYS,
) -> DataFrame:
    """Correct labels to satisfy the rule that churn requires more than `idle_days` of inactivity.

    Users retained for at most `idle_days` cannot have churned. The last active date is adjusted
    if it falls before signup or within the inactivity window. Retention is measured from signup to
    churn, or to `as_of` for users who have not churned. Labels of unknown users are unchanged.

    This is not idempotent: it both reads and overwrites `retention_days`, so apply it only once.
    """
    signup = col("signup_date")
    last_active = col("last_active_date")
    retention_too_short = col("retention_days") <= idle_days
    churn_flag = when(retention_too_short, False).otherwise(col("churn_flag"))
    max_last_active = date_sub("churn_date", idle_days + 1)
    active_in_idle_window = ifnull(churn_flag, lit(True)) & (
        last_active > max_last_active
    )
    repaired_columns = {
        "churn_flag": churn_flag,
        "churn_date": when(retention_too_short, None).otherwise(col("churn_date")),
        "last_active_date": when(last_active < signup, signup)
        .when(active_in_idle_window, max_last_active)
        .otherwise(last_active),
        "retention_days": datediff(
            when(churn_flag, col("churn_date")).otherwise(as_of), signup
        ),
    }
    # Use a single projection so that every rule reads the original values.
    known_user_repairs = {
        name: when(signup.isNotNull(), value).otherwise(col(name))
        for name, value in repaired_columns.items()
    }
    with_signup = labels.join(users.select("user_id", "signup_date"), "user_id", "left")
    return with_signup.withColumns(known_user_repairs).drop("signup_date")


def churn_labels_from_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Label every user from observed activity: more than 30 idle days means churned."""
    sources = Sources(spark, data_dir)
    observed = with_observed_churn(sources["users"], sources["daily_activity"], as_of)
    table = output_table(spark, output, CHURN_LABELS.name)
    table.replace(conform_to_schema(observed, CHURN_LABELS))
    return table.read().drop("churn_reason_category", "reactivation_attempts")


def churn_label_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Repair the stored churn labels exactly once, even if the job is rerun.

    If `output` has no labels yet, it is first initialised from the source labels.
    """
    sources = Sources(spark, data_dir)
    table = output_table(spark, output, CHURN_LABELS.name)
    if not table.exists():
        table.replace(sources["churn_labels"])
    if not table.has(REPAIRED):
        table.replace(repair_labels(table.read(), sources["users"], as_of), REPAIRED)
    return table.read()


def churn_label_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = CUTOFF_DATE,
) -> DataFrame:
    """Replace the stored labels with ones derived from activity, then apply the repair rule."""
    output = output or new_scratch_folder(spark, "labels")
    churn_labels_from_activity(spark, data_dir, output, as_of)
    return churn_label_repair(spark, data_dir, output, as_of)


def churn_label_audit(
    spark: SparkSession, data_dir: str, as_of: date = CUTOFF_DATE
) -> DataFrame:
    """Find the users whose stored churn flag is missing or disagrees with their activity."""
    sources = Sources(spark, data_dir)
    stored_labels = sources["churn_labels"].select(
        "user_id", col("churn_flag").alias("stored_flag"), lit(True).alias("has_label")
    )
    stored_flag = col("stored_flag")
    observed_flag = col("churn_flag")
    finding = (
        when(col("has_label").isNull(), "no_label")
        .when(stored_flag.isNull(), "null_flag")
        .when(observed_flag & ~stored_flag, "missed_churn")
        .when(stored_flag & ~observed_flag, "false_churn")
    )
    return (
        with_observed_churn(sources["users"], sources["daily_activity"], as_of)
        .join(stored_labels, "user_id", "left")
        .select(
            "user_id",
            finding.alias("finding"),
            stored_flag,
            observed_flag.alias("observed_flag"),
            datediff(lit(as_of), "last_seen_date").alias("idle_days"),
        )
        .dropna(subset="finding")
    )
