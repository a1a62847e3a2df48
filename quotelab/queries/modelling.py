"""Queries that fit a model to the quotes."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.models import (
    close_estimates,
    column_guesses,
    price_level,
    price_tiers,
    segments,
    trends,
)
from quotelab.queries import inputs

FIRST_HOLDOUT_YEAR = 2022


def fit_security_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant-growth trend to each security's closes."""
    return trends.fit_security_trends(inputs.quotes(spark, data_dir))


def like_for_like_yearly_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a yearly price level that controls for securities entering and leaving the market."""
    return price_level.like_for_like_yearly_level(inputs.quotes(spark, data_dir))


def estimate_missing_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict closes from the open, low and high using a model trained on sessions before 2022."""
    return close_estimates.estimate_missing_closes(
        inputs.quotes(spark, data_dir), FIRST_HOLDOUT_YEAR
    )


def cluster_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into five segments by price level and traded volume."""
    return segments.cluster_securities(inputs.quotes(spark, data_dir))


def fit_close_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component Gaussian mixture to the log closes, with one component per price tier."""
    return price_tiers.fit_close_mixture(inputs.quotes(spark, data_dir))


def guess_unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a quote column for each header not matched by the keyword rules, based on its cell types."""
    return column_guesses.suggest_column_mappings(
        column_guesses.count_cell_types(inputs.load_archive(spark, data_dir))
    )
