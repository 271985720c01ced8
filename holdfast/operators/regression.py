"""Small statistical models solved to machine precision from aggregated counts."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    greatest,
    lit,
    log1p,
    zip_with,
)

INTERCEPT = "intercept"
MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so no further iteration is needed after a step this small.
CONVERGENCE_TOLERANCE = 1e-6


def fit_logistic(
    grouped_counts: DataFrame, features: Sequence[str], hits: str, trials: str
) -> dict[str, float] | None:
    """Fit a ridge logistic regression and return the `INTERCEPT` and unscaled feature coefficients.

    `grouped_counts` has one row per combination of feature values, with its `trials` and `hits`
    counts. The fit minimises the summed loss plus half the squared feature coefficients. Returns
    None unless both outcomes occur.

    Each Newton step is one aggregation. A few steps reach the exact minimum, which odds ratios
    and propensity weights require and a first-order solver only approximates.
    """
    x = [lit(1.0), *[col(name).cast("double") for name in features]]
    training_df = grouped_counts.select(
        array(*x).alias("x"), col(hits).alias("y"), col(trials).alias("n")
    )
    training_df.persist()
    try:
        total_hits, total_trials = training_df.agg(F.sum("y"), F.sum("n")).first()
        if not total_hits or total_hits == total_trials:
            return None
        initial_beta = np.zeros(len(x))
        initial_beta[0] = math.log(total_hits / (total_trials - total_hits))
        return dict(
            zip([INTERCEPT, *features], _minimise(training_df, initial_beta).tolist())
        )
    finally:
        training_df.unpersist()


def _minimise(training_df: DataFrame, beta: np.ndarray) -> np.ndarray:
    num_params = len(beta)
    ridge = np.diag([0.0] + [1.0] * (num_params - 1))
    x = [col("x")[i] for i in range(num_params)]
    y = col("y")
    n = col("n")
    score = col("score")
    p = col("p")
    softplus = greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))
    lower_indices = np.tril_indices(num_params)
    aggregates = [
        F.sum(n * softplus - y * score),
        array(*[F.sum((n * p - y) * term) for term in x]),
        array(*[F.sum(n * p * (1 - p) * x[i] * x[j]) for i, j in zip(*lower_indices)]),
    ]
    best_loss, step = math.inf, np.zeros(num_params)
    for _ in range(MAX_NEWTON_STEPS):
        scored = training_df.withColumn("score", dot("x", beta)).withColumn(
            "p", sigmoid(score)
        )
        loss, gradient, hessian_entries = scored.agg(*aggregates).first()
        loss += beta @ ridge @ beta / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            beta = beta + step
            continue
        hessian = np.zeros((num_params, num_params))
        hessian[lower_indices] = hessian.T[lower_indices] = hessian_entries
        best_loss = loss
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ beta)
        beta = beta - step
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return beta
    raise ArithmeticError("The logistic fit did not converge")


def dot(vector: Column | str, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column with fixed weights.

    Passing the weights as one array literal keeps them out of the generated code, so an iterative
    job compiles its plan once instead of on every iteration.
    """
    products = zip_with(vector, lit([float(w) for w in weights]), lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, term: acc + term)


def sigmoid(score: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-score))


def log_odds(coefficients: Mapping[str, float]) -> Column:
    """Return the linear predictor of a `fit_logistic` model."""
    terms = (
        col(name) * value for name, value in coefficients.items() if name != INTERCEPT
    )
    return sum(terms, lit(coefficients[INTERCEPT]))


def fit_decay(daily_counts: DataFrame, group_col: str) -> DataFrame:
    """Fit `initial_rate * exp(-decay_per_day * t)` per group by Poisson maximum likelihood.

    `daily_counts` has one row per group and integer day `t`, with the `events` on that day and the
    subjects `leaving` observation after it, so group size is bounded by the number of days. Also
    returns the total `exposure` in subject-days and the total `events`.
    """

    def fit_group(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        t = np.arange(counts["t"].max() + 1)
        exit_counts = np.zeros(len(t), dtype=np.int64)
        exit_counts[counts["t"]] = counts["leaving"]
        exposure = exit_counts[::-1].cumsum()[::-1]
        total_events = int(counts["events"].sum())
        total_event_time = int((counts["events"] * counts["t"]).sum())

        rate = decay = None
        if 0 < total_event_time < total_events * int(t[-1]):
            centred_t = t - total_event_time / total_events
            # The fitted mean time falls as decay grows; bisect until it matches the observed mean.
            low, high = -100.0, 100.0
            for _ in range(80):
                decay = (low + high) / 2
                exponent = -decay * centred_t
                residual = (exposure * np.exp(exponent - exponent.max())) @ centred_t
                low, high = (decay, high) if residual > 0 else (low, decay)
            rate = total_events * math.exp(
                -np.logaddexp.reduce(np.log(exposure) - decay * t)
            )
        return pd.DataFrame([(*key, exposure.sum(), total_events, rate, decay)])

    group_type = daily_counts.schema[group_col].dataType.simpleString()
    result_schema = (
        "exposure bigint, events bigint, initial_rate double, decay_per_day double"
    )
    return daily_counts.groupBy(group_col).applyInPandas(
        fit_group, f"{group_col} {group_type}, {result_schema}"
    )
