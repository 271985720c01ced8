"""The rate of a flag by segment, with normal and bootstrap confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, pandas_udf, sqrt

from holdfast.functions.numbers import clamp

SEGMENT_KEYS = ["attribute", "segment"]

# The normal quantile for a two-sided 95% interval, and that interval's percentiles.
Z_95 = 1.959964
PERCENTILES_95 = (2.5, 97.5)


def explode_segments(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null attribute, so one aggregation covers all attributes."""
    string_df = df.select(*keep, *[col(name).cast("string") for name in attributes])
    return string_df.unpivot(list(keep), list(attributes), *SEGMENT_KEYS).dropna(
        subset="segment"
    )


def rate_by(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Compute the non-null flag count `n`, true count `hits` and `rate` per non-null key."""
    return (
        df.dropna(subset=[*keys, flag_col])
        .groupBy(*keys)
        .agg(count("*").alias("n"), count_if(flag_col).alias("hits"))
        .withColumn("rate", col("hits") / col("n"))
    )


def with_normal_interval(rates: DataFrame) -> DataFrame:
    """Add the 95% normal interval (`ci_low`, `ci_high`) to `rate_by` output, clamped to 0..1."""
    rate = col("rate")
    margin = sqrt(rate * (1 - rate) / col("n")) * Z_95
    return rates.withColumns(
        {
            "ci_low": clamp(rate - margin, 0.0, 1.0),
            "ci_high": clamp(rate + margin, 0.0, 1.0),
        }
    )


def with_bootstrap_interval(
    rates: DataFrame, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Add the 95% percentile bootstrap interval (`ci_low`, `ci_high`) to `rate_by` output.

    The hit count in a resample of n flags is Binomial(n, rate), so each resample is one draw and
    the underlying rows are never copied. The draws depend only on the seed and the two counts.
    """

    @pandas_udf("ci_low double, ci_high double")
    def bootstrap_udf(sample_sizes: pd.Series, hit_counts: pd.Series) -> pd.DataFrame:
        def compute_bounds(n: int, hits: int) -> np.ndarray:
            draws = np.random.default_rng([seed, n, hits]).binomial(
                n, hits / n, resamples
            )
            return np.percentile(draws, PERCENTILES_95) / n

        return pd.DataFrame(
            list(map(compute_bounds, sample_sizes, hit_counts)),
            columns=["ci_low", "ci_high"],
        )

    return rates.withColumn("_interval", bootstrap_udf("n", "hits")).select(
        *rates.columns, "_interval.*"
    )
