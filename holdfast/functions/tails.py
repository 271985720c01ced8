"""Tail probabilities for test statistics, using the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, try_reflect, when

# Smaller probabilities are beyond the accuracy of the special functions and are reported as 0.
MIN_P_VALUE = 1e-12


def _probability(class_name: str, method: str, *arguments: Column) -> Column:
    p_value = try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method),
        *[argument.cast("double") for argument in arguments],
    ).cast("double")
    return when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)


def f_upper_tail(statistic: Column, df_between: Column, df_within: Column) -> Column:
    """Return P(F >= statistic) under the F distribution."""
    x = try_divide(df_within, df_within + df_between * statistic)
    return _probability("Beta", "regularizedBeta", x, df_within / 2, df_between / 2)


def t_two_sided(statistic: Column, dof: Column) -> Column:
    """Return P(|T| >= |statistic|) under Student's t distribution. `dof` may be fractional."""
    return f_upper_tail(statistic * statistic, lit(1), dof)


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) under the chi-square distribution."""
    return _probability("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def normal_two_sided(z_score: Column) -> Column:
    """Return twice the normal upper-tail probability at `z_score`, capped at 1."""
    return _probability("Erf", "erfc", z_score / math.sqrt(2))
