"""Fit a Gaussian mixture model to log closing prices.

Spark aggregates the closes into narrow bins (count, mean and variance) in one pass. Bins are a tenth as wide
as the narrowest tier, so expectation-maximization (EM) over the bins matches EM over the rows, without a table
scan per iteration. Each order of magnitude in price takes about 2,300 bins, regardless of the row count.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, floor, log, var_pop

from quotelab.operators.closes import filter_priced_quotes

N_TIERS = 3
MIN_STD = 0.01
BIN_WIDTH = MIN_STD / 10

# After MIN_ITERATIONS, EM stops as soon as the mean log-likelihood improves by less than this. Termination is
# guaranteed because MIN_STD bounds the likelihood.
CONVERGENCE_TOLERANCE = 1e-7
MIN_ITERATIONS = 20

_SCHEMA = "tier int, weight double, mean_log double, std_log double, n_closes bigint"


def fit_close_mixture(quotes: DataFrame, n_tiers: int = N_TIERS) -> DataFrame:
    """Return one row per price tier, cheapest first, or no rows if there are fewer distinct closes than tiers."""
    spark = quotes.sparkSession
    closes = filter_priced_quotes(quotes).select("cloture")
    log_close = log("cloture")
    bins = (
        closes.groupBy(floor(log_close / BIN_WIDTH))
        .agg(F.count("*"), avg(log_close), var_pop(log_close))
        .collect()
    )
    if len(bins) < n_tiers and len(closes.distinct().take(n_tiers)) < n_tiers:
        return spark.createDataFrame([], _SCHEMA)

    _, counts, means, variances = np.array(sorted(bins)).T
    weight, mean, std = _maximise_likelihood(
        counts / counts.sum(), means, variances, n_tiers
    )
    order = np.argsort(mean, kind="stable")
    tier_params = {
        "tier": range(1, n_tiers + 1),
        "weight": weight[order],
        "mean_log": mean[order],
        "std_log": std[order],
        "n_closes": [int(counts.sum())] * n_tiers,
    }
    return spark.createDataFrame(pa.table(tier_params), _SCHEMA)


def _maximise_likelihood(
    shares: np.ndarray, means: np.ndarray, variances: np.ndarray, n_tiers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run EM from equal-frequency quantile buckets and return each tier's weight, mean and standard deviation."""
    bounds = np.linspace(0, 1, n_tiers + 1)[:, None]
    cumulative = np.concatenate([[0], np.cumsum(shares)])
    # Weighted responsibilities: the share of all closes assigned to each tier (row) from each bin (column).
    weighted_resp = np.diff(np.clip(cumulative, bounds[:-1], bounds[1:]))
    log_likelihood = -np.inf
    for iteration in count():
        weight = np.maximum(
            weighted_resp.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        mean = (weighted_resp * means).sum(axis=1, keepdims=True) / weight
        squared_errors = (means - mean) ** 2 + variances
        std = np.maximum(
            np.sqrt(
                (weighted_resp * squared_errors).sum(axis=1, keepdims=True) / weight
            ),
            MIN_STD,
        )

        log_joint = np.log(weight / std) - squared_errors / (2 * std**2)
        log_marginal = np.logaddexp.reduce(log_joint, axis=0)
        weighted_resp = shares * np.exp(log_joint - log_marginal)
        prev_log_likelihood = log_likelihood
        log_likelihood = (shares * log_marginal).sum()
        if (
            iteration >= MIN_ITERATIONS
            and log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE
        ):
            break
    return weight.ravel(), mean.ravel(), std.ravel()
