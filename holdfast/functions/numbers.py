"""Numeric expressions that preserve nulls and never raise under ANSI mode."""

import math
from collections.abc import Set

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, coalesce, col, expr, lit, when


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value.cast("double")) < math.inf, value)


def clamp(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clamp a value to `[low, high]`. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def true_fraction(flag: str) -> Column:
    """Aggregate: return the fraction of non-null flags that are true, or null if all are null."""
    return avg(col(flag).cast("int"))


def indicator(condition: Column | str) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    condition = col(condition) if isinstance(condition, str) else condition
    return when(condition, 1.0).otherwise(0.0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without the precision loss of floating-point division."""
    return call_function("div", dividend, lit(divisor))


def is_in_integers(name: str, values: Set[int | None]) -> Column:
    """Check whether an integer column is in `values`. Builds faster than `isin` for large sets."""
    in_values = expr(
        f"`{name}` IN ({', '.join(map(str, sorted(values - {None}))) or 'NULL'})"
    )
    return in_values | col(name).isNull() if None in values else in_values
