"""Queries on closing prices: statistics, rankings and distributions, overall and by year.

Unless stated otherwise, missing closes are treated as zero and yearly queries exclude undated rows.
"""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import distributions, outliers, rankings, sketches, statistics
from quotelab.operators.closes import (
    fill_close,
    filter_priced_quotes,
    with_year,
    yearly_closes,
)
from quotelab.operators.frequencies import Frequencies, count_values
from quotelab.operators.trimming import trim_outliers_iteratively
from quotelab.queries import inputs
from quotelab.schema import CLOSE_COLUMNS
from quotelab.sources.tables import read_table


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the close, year and session columns: count, mean, standard deviation, min, max and quartiles."""
    return statistics.describe_columns(
        inputs.load_dated_closes(spark, data_dir), "cloture", "annee", "seance"
    )


def close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation, min and max of all closes."""
    return statistics.close_stats(_overall_price_frequencies(spark, data_dir))


def yearly_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each year's closes: row count, mean, median, standard deviation, min, max and distinct codes."""
    return statistics.compute_yearly_close_stats(
        inputs.load_dated_closes(spark, data_dir)
    )


def yearly_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close per year from the consolidated CSV, with min, max and counts."""
    return statistics.compute_yearly_mean_trend(
        yearly_closes(read_table(spark, data_dir, "combined_rows"))
    )


def monthly_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close per year and month, flagging years with too few months for a trend."""
    return statistics.compute_monthly_mean_trend(
        inputs.load_dated_closes(spark, data_dir)
    )


def top_codes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten codes with the highest mean close in each year."""
    return rankings.top_codes_per_year(_yearly_code_means(spark, data_dir))


def yearly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank codes by mean close within each year and compute the year-over-year rank change."""
    return rankings.yearly_rank_changes(_yearly_code_means(spark, data_dir))


def top_codes_by_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten codes with the highest mean close over the whole history."""
    return rankings.top_by_mean_close(inputs.load_all_closes(spark, data_dir), "code")


def top_names_by_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten names with the highest mean close over the whole history."""
    return rankings.top_by_mean_close(inputs.load_all_closes(spark, data_dir), "valeur")


def close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all closes with 30 equal-width bins."""
    return distributions.compute_histogram(_overall_price_frequencies(spark, data_dir))


def yearly_close_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each year's closes with 30 equal-width bins over that year's range."""
    return distributions.compute_histogram(_yearly_price_frequencies(spark, data_dir))


def close_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density estimate of all closes."""
    return distributions.compute_density_curve(
        _overall_price_frequencies(spark, data_dir)
    )


def yearly_close_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density estimate of each year's closes."""
    return distributions.compute_density_curve(
        _yearly_price_frequencies(spark, data_dir)
    )


def close_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all closes: quartiles, whiskers and outlier count."""
    return outliers.compute_box_stats(_overall_price_frequencies(spark, data_dir))


def yearly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each year's closes."""
    return outliers.compute_box_stats(_yearly_price_frequencies(spark, data_dir))


def close_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes whose close is outside the IQR fences of the full dataset."""
    closes = fill_close(inputs.quotes(spark, data_dir))
    return outliers.find_iqr_outliers(closes, "cloture").select(*CLOSE_COLUMNS, "side")


def yearly_close_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes whose close is outside the IQR fences for their year."""
    closes = with_year(fill_close(inputs.quotes(spark, data_dir)))
    return outliers.find_iqr_outliers(closes, "cloture", ["annee"]).select(
        "annee", *CLOSE_COLUMNS, "side"
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust yearly statistics of valid prices by iteratively removing outliers until none remain."""
    closes = filter_priced_quotes(inputs.load_dated_closes(spark, data_dir))
    return trim_outliers_iteratively(count_values(closes, "cloture", ["annee"]))


def approx_yearly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's close quartiles within a rank error of 0.1%."""
    return sketches.approx_yearly_quartiles(inputs.load_dated_closes(spark, data_dir))


def approx_yearly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each year's density curve, for datasets with high-cardinality prices."""
    return distributions.approx_density_curve(
        inputs.load_dated_closes(spark, data_dir), "cloture", ["annee"]
    )


def _overall_price_frequencies(spark: SparkSession, data_dir: str) -> Frequencies:
    return count_values(inputs.load_all_closes(spark, data_dir), "cloture")


def _yearly_price_frequencies(spark: SparkSession, data_dir: str) -> Frequencies:
    return count_values(inputs.load_dated_closes(spark, data_dir), "cloture", ["annee"])


def _yearly_code_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.compute_mean_closes(
        inputs.load_dated_closes(spark, data_dir), "annee", "code"
    )
