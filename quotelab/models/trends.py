"""Fit a log-linear (constant-growth) price trend for each security."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, regr_slope, unix_date

from quotelab.operators.closes import aggregate_daily_closes


def fit_security_trends(quotes: DataFrame) -> DataFrame:
    """Regress the log daily close on the date by least squares, for each security with at least two sessions.

    Returns the growth factor per calendar day and the fitted price at the first and the last session.
    """
    day = unix_date("seance")
    log_close = log("cloture")
    slope = regr_slope(log_close, day)

    def predict_close(target_day: Column) -> Column:
        return exp(avg(log_close) + slope * (target_day - avg(day)))

    return (
        aggregate_daily_closes(quotes)
        .groupBy("code")
        .agg(
            count("*").alias("n_sessions"),
            exp(slope).alias("daily_factor"),
            predict_close(F.min(day)).alias("fitted_first"),
            predict_close(F.max(day)).alias("fitted_last"),
        )
        .filter(col("n_sessions") > 1)
    )
