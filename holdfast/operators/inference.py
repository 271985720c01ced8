"""Hypothesis tests implemented as aggregations. Rows with a null input are excluded.

If a statistic is undefined for the data, both the statistic and its p-value are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    inline,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from holdfast.functions import tails
from holdfast.functions.numbers import total
from holdfast.operators.frames import make_struct
from holdfast.operators.ordered import running_total


def anova(rows: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Run a one-way analysis of variance to test whether the group means are equal."""
    group_stats_df = (
        rows.filter(col(group_col).isNotNull() & value.isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias("size"),
            avg(value).alias("mean"),
            var_pop(value).alias("var"),
        )
    )
    size, mean = col("size"), col("mean")
    grand_mean = group_stats_df.agg(
        try_divide(F.sum(size * mean), F.sum(size))
    ).scalar()
    sums_df = group_stats_df.withColumn("offset", mean - grand_mean).agg(
        total(size).alias("n"),
        count("*").alias("group_count"),
        (count("*") - 1).alias("df_between"),
        (total(size) - count("*")).alias("df_within"),
        F.sum(size * col("offset") ** 2).alias("between"),
        F.sum(size * col("var")).alias("within"),
    )
    dof_between = col("df_between")
    dof_within = col("df_within")
    statistic = try_divide(
        try_divide("between", dof_between), try_divide("within", dof_within)
    )
    return (
        sums_df.withColumn("f_statistic", statistic)
        .withColumn(
            "p_value", tails.f_upper_tail(col("f_statistic"), dof_between, dof_within)
        )
        .drop("between", "within")
    )


def welch_t_test(rows: DataFrame, is_high: Column, value: str) -> DataFrame:
    """Run a two-sided, unequal-variance t-test on the difference in means (high minus low)."""
    high_value = when(is_high, col(value))
    low_value = when(~is_high, col(value))
    moments_df = rows.agg(
        count(high_value).alias("n_high"),
        count(low_value).alias("n_low"),
        avg(high_value).alias("mean_high"),
        avg(low_value).alias("mean_low"),
        try_divide(var_samp(high_value), count(high_value)).alias("v_high"),
        try_divide(var_samp(low_value), count(low_value)).alias("v_low"),
    )
    v_high, v_low = col("v_high"), col("v_low")
    statistic = try_divide(col("mean_high") - col("mean_low"), sqrt(v_high + v_low))
    dof = try_divide(
        (v_high + v_low) ** 2,
        try_divide(v_high**2, col("n_high") - 1)
        + try_divide(v_low**2, col("n_low") - 1),
    )
    return (
        moments_df.withColumns({"t_statistic": statistic, "dof": dof})
        .withColumn("p_value", tails.t_two_sided(col("t_statistic"), col("dof")))
        .drop("v_high", "v_low")
    )


def mann_whitney(rows: DataFrame, is_high: Column, value: str) -> DataFrame:
    """Run a two-sided Mann-Whitney U test (normal approximation, tie and continuity corrections).

    U counts the high-low pairs in which the high row has the greater value; ties count as half.
    It is computed from counts per distinct value, which avoids generating pairs or ranking rows.
    """
    counts_df = (
        rows.filter(col(value).isNotNull())
        .groupBy(value)
        .agg(count_if(is_high).alias("high"), count_if(~is_high).alias("low"))
    )
    high_count = col("high")
    low_count = col("low")
    tie_count = (high_count + low_count).cast("double")
    sums_df = running_total(counts_df, low_count, "low_through", order_by=[value]).agg(
        total(high_count).alias("n_high"),
        total(low_count).alias("n_low"),
        total(high_count * (col("low_through") - low_count / 2)).alias("u_statistic"),
        F.sum(tie_count**3 - tie_count).alias("ties"),
        count_if(tie_count > 0).alias("distinct_values"),
    )
    u = col("u_statistic")
    n = (col("n_high") + col("n_low")).cast("double")
    pair_count = col("n_high").cast("double") * col("n_low")
    u_stddev = sqrt(pair_count / 12 * (n + 1 - try_divide("ties", n * (n - 1))))
    z_score = try_divide(greatest(u, pair_count - u) - pair_count / 2 - 0.5, u_stddev)
    return (
        sums_df.withColumn("z_score", when(col("distinct_values") > 1, z_score))
        .withColumn("p_value", tails.normal_two_sided(col("z_score")))
        .drop("ties", "distinct_values")
    )


def pearson_correlation(rows: DataFrame, x: Column, y: Column) -> DataFrame:
    """Compute `n` and `pearson_r`. The correlation is null if either variable is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    non_null_df = rows.filter(x.isNotNull() & y.isNotNull())
    return non_null_df.agg(count("*").alias("n"), r.alias("pearson_r"))


def contingency_table(
    segments_df: DataFrame, outcome_col: str, classes: Sequence[object] = (False, True)
) -> DataFrame:
    """Cross-tabulate each attribute's segments (see `explode_segments`) by outcome class.

    Returns the `observed` and `expected` count of every cell, including empty cells. A segment's
    class counts are pivoted into one row, so the marginal totals need no cross join.
    """
    class_cols = {f"_class{i}": value for i, value in enumerate(classes)}
    counts_df = (
        segments_df.filter(col(outcome_col).isin(*classes))
        .groupBy("attribute", "segment")
        .agg(
            *[
                count_if(col(outcome_col) == value).alias(name)
                for name, value in class_cols.items()
            ]
        )
        .withColumn("_size", sum(map(col, class_cols)))
    )
    # One row per attribute.
    marginals_df = counts_df.groupBy("attribute").agg(
        *[F.sum(name).alias(f"{name}_total") for name in ("_size", *class_cols)]
    )
    cells = [
        make_struct(
            **{outcome_col: value},
            observed=col(name),
            expected=col("_size").cast("double")
            * col(f"{name}_total")
            / col("_size_total"),
        )
        for name, value in class_cols.items()
    ]
    return (
        counts_df.join(broadcast(marginals_df), "attribute")
        .select("attribute", "segment", inline(array(*cells)))
        .filter(col("expected") > 0)
    )


def chi_square(
    segments_df: DataFrame, outcome_col: str, classes: Sequence[object] = (False, True)
) -> DataFrame:
    """Run Pearson's test of independence per attribute, with Yates' correction for 2x2 tables."""
    abs_diff = F.abs(col("observed") - col("expected"))
    num_classes = sum(F.max(col(outcome_col) == value).cast("int") for value in classes)
    sums_df = (
        contingency_table(segments_df, outcome_col, classes)
        .groupBy("attribute")
        .agg(
            F.sum("observed").alias("n"),
            ((count("*") / num_classes - 1) * (num_classes - 1))
            .cast("bigint")
            .alias("dof"),
            F.sum(abs_diff**2 / col("expected")).alias("plain"),
            F.sum(greatest(abs_diff - 0.5, lit(0.0)) ** 2 / col("expected")).alias(
                "corrected"
            ),
        )
    )
    dof = col("dof")
    statistic = when(dof == 1, col("corrected")).when(dof > 1, col("plain"))
    return sums_df.select(
        "attribute", "n", "dof", statistic.alias("chi_square")
    ).withColumn("p_value", tails.chi_square_upper_tail(col("chi_square"), dof))
