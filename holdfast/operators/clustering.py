"""Deterministic k-means clustering with k = 2."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

from holdfast.operators.regression import dot

MAX_ITERATIONS = 200
# Stop iterating when at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.002
# A standard deviation this small relative to the mean is rounding noise in a constant column.
TOLERANCE = 1e-12


def standardise_features(df: DataFrame, features: Sequence[Column]) -> Column:
    """Return an array of the features scaled to mean 0 and variance 1, or 0 where constant."""
    means, stddevs = df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    return array(
        *[
            (
                (feature - mean) / stddev
                if stddev and stddev > TOLERANCE * abs(mean)
                else lit(0.0)
            )
            for feature, mean, stddev in zip(features, means, stddevs)
        ]
    )


def split_two_means(df: DataFrame, features_col: str, num_features: int) -> Column:
    """Split points scaled by `standardise_features` into two clusters.

    True marks the cluster whose centroid has the greater first coordinate. Lloyd's algorithm is
    initialised with the best single-axis split at zero and can only improve on it. There is no
    random initialisation, so assignments are reproducible. Each iteration aggregates `df` once.
    """
    coordinates = [col(features_col)[i] for i in range(num_features)]

    def summarise(in_cluster: Column) -> Column:
        sums = [F.sum(when(in_cluster, value).otherwise(0.0)) for value in coordinates]
        return struct(count_if(in_cluster).alias("size"), array(*sums).alias("sums"))

    n, *splits = df.agg(
        count("*"), *[summarise(value > 0) for value in coordinates]
    ).first()

    def compute_split_gain(axis: int) -> float:
        size, sums = splits[axis]
        return np.dot(sums, sums) * n / (size * (n - size)) if 0 < size < n else 0.0

    best_axis = max(range(num_features), key=compute_split_gain)
    if not compute_split_gain(best_axis):
        return lit(False)

    label, (size, sums) = coordinates[best_axis] > 0, splits[best_axis]
    augmented = array_append(features_col, 1.0)
    for _ in range(MAX_ITERATIONS):
        # The points sum to zero, so one cluster's sums determine both centroids.
        mean_a = np.array(sums) / size
        mean_b = -np.array(sums) / (n - size)
        new_label = (
            dot(
                augmented, [*(mean_a - mean_b), (mean_b @ mean_b - mean_a @ mean_a) / 2]
            )
            > 0
        )
        num_reassigned, stats = df.agg(
            count_if(new_label != label), summarise(new_label)
        ).first()
        if num_reassigned <= CONVERGENCE_TOLERANCE * n:
            return label if mean_a[0] >= mean_b[0] else ~label
        label, (size, sums) = new_label, stats
    raise ArithmeticError("The clusters did not settle")
