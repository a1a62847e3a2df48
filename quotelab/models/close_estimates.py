"""Impute a missing close from the session's open, low and high, instead of filling it with zero.

The model learns the typical position of the close within the low-high range, given the position of the open.
Out-of-range closes, such as those with a misplaced decimal point, are ignored, and estimates stay within the range.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    rint,
    try_divide,
    when,
    year,
    zeroifnull,
)

from quotelab.functions.numbers import is_valid_price
from quotelab.operators.cleaning import drop_undated
from quotelab.schema import PRICE_COLUMNS

# Number of bins used to discretize the positions of the open and the close within the low-high range.
OPEN_BINS = 10
CLOSE_BINS = 200

# Weight, in sessions, of the prior that a session closes at the midpoint of its range.
PRIOR_SESSIONS = 10


@dataclass(frozen=True)
class CloseModel:
    """Maps each open bin to the typical position of the close, from 0 at the low to 1 at the high."""

    positions: dict[int, float]

    def estimate(self) -> Column:
        """Return the estimated close, falling back to the open if the model had no training data."""
        if not self.positions:
            return col("ouverture")
        position_by_bin = lit(
            [self.positions.get(open_bin, 0.5) for open_bin in range(OPEN_BINS + 1)]
        )
        low, high = _ordered_low_high()
        return low + (high - low) * get(position_by_bin, _step("ouverture", OPEN_BINS))


def fit_close_model(sessions: DataFrame) -> CloseModel:
    """Fit the model on rows with all four prices. Both positions are binned, so the aggregation state is small."""
    low, high = _ordered_low_high()
    open_bin = _step("ouverture", OPEN_BINS).alias("open")
    is_informative = (low < high) & col("cloture").between(low, high)
    close_bin = when(is_informative, _step("cloture", CLOSE_BINS)).alias("close")
    n_sessions = zeroifnull(F.sum(when(isnotnull("close"), col("count"))))
    median = zeroifnull(percentile("close", 0.5, col("count"))) / CLOSE_BINS
    position = (n_sessions * median + PRIOR_SESSIONS * 0.5) / (
        n_sessions + PRIOR_SESSIONS
    )
    return CloseModel(
        dict(
            sessions.groupBy(open_bin, close_bin)
            .count()
            .groupBy("open")
            .agg(position)
            .collect()
        )
    )


def estimate_missing_closes(quotes: DataFrame, holdout_year: int) -> DataFrame:
    """Train on the known closes before ``holdout_year``, and return all other valid rows with an ``estimate``.

    Holdout rows keep their actual close alongside the estimate, so they can be used to evaluate the model.
    """
    open_price, close, low, high = map(col, PRICE_COLUMNS)
    valid_quotes = (
        drop_undated(quotes)
        .filter(is_valid_price(open_price) & is_valid_price(low) & is_valid_price(high))
        .select(
            "seance",
            "code",
            open_price,
            low,
            high,
            when(is_valid_price(close), close).alias("cloture"),
        )
    )
    is_training = close.isNotNull() & (year("seance") < holdout_year)
    model = fit_close_model(valid_quotes.filter(is_training))
    return valid_quotes.filter(~is_training).withColumn("estimate", model.estimate())


def _ordered_low_high() -> tuple[Column, Column]:
    """Return the low and the high, swapping them if they are reversed."""
    return least("plus_bas", "plus_haut"), greatest("plus_bas", "plus_haut")


def _step(price_col: str, n_bins: int) -> Column:
    low, high = _ordered_low_high()
    position = least(
        greatest(try_divide(col(price_col) - low, high - low), lit(0.0)), lit(1.0)
    )
    return rint(position * n_bins).cast("int")
