"""Queries on individual securities and trading sessions."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import returns, securities, series, sketches
from quotelab.queries import inputs


def security_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each security: current name, quoted date range, trading activity and price level."""
    return securities.security_profiles(inputs.quotes(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name history of each code, which explains why rankings by name and by code differ."""
    return securities.build_name_history(inputs.quotes(spark, data_dir))


def link_security_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link codes of the same company via shared names, transitively across name and code changes."""
    return securities.link_security_identities(inputs.quotes(spark, data_dir))


def security_close_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier closes, such as misplaced decimal points, using IQR fences per security and year."""
    return securities.security_close_outliers(inputs.quotes(spark, data_dir))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive trading days on which a listed security has no quote."""
    return series.find_session_gaps(inputs.quotes(spark, data_dir))


def carry_forward_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each security's close so that every trading day has a value."""
    return series.forward_fill_closes(inputs.quotes(spark, data_dir))


def monthly_security_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bars per security: first, last, min, max and mean close, plus volume."""
    return series.monthly_security_bars(inputs.quotes(spark, data_dir))


def rolling_close_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-over-session change and 20-session moving average of each security's close."""
    return series.compute_rolling_close_trend(inputs.quotes(spark, data_dir))


def yearly_security_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's yearly volatility, maximum drawdown and market beta."""
    return returns.yearly_security_risk(inputs.quotes(spark, data_dir))


def correlated_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each security, find the five others whose price movements are most correlated with it."""
    return returns.correlated_securities(inputs.quotes(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the quotes and aggregate trading activity by session and quotation group."""
    return series.daily_market_summary(inputs.quotes(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of codes, names, trading days and (session, code) pairs, per year and overall."""
    return sketches.approx_distinct_counts(inputs.quotes(spark, data_dir))


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes that account for at least 0.1% of rows, with approximate counts."""
    return sketches.approx_frequent_codes(inputs.quotes(spark, data_dir))
