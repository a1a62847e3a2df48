"""Queries for cleaning, profiling and data quality checks on quotes."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import (
    cleaning,
    closes,
    deliveries,
    quality,
    rankings,
    statistics,
)
from quotelab.plans.analysis import TOP_CODES_LIMIT
from quotelab.queries import inputs
from quotelab.sources.tables import read_table


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop quotes missing a code or name, remove exact duplicates, then trim the identifiers."""
    return cleaning.clean_quotes(inputs.quotes(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after cleaning, and how many each rule removes."""
    return cleaning.cleaning_audit(inputs.quotes(spark, data_dir))


def date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid session dates in the consolidated CSV."""
    return quality.count_date_validity(read_table(spark, data_dir, "combined_rows"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quotes: row count, date range, trading days, companies, volume and trades."""
    return quality.dataset_overview(inputs.quotes(spark, data_dir))


def years_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct years with valid dates in the consolidated CSV."""
    return quality.list_distinct_years(
        closes.overall_closes(read_table(spark, data_dir, "combined_rows"))
    )


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's row count and share of dated rows, along with the overall year range."""
    return quality.year_distribution(inputs.quotes(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each quote column."""
    return quality.profile_nulls(inputs.quotes(spark, data_dir))


def null_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the analyzed columns before and after the yearly analysis fills them."""
    unfilled = closes.select_closes(read_table(spark, data_dir, "combined_rows"))
    return quality.build_null_fill_report(unfilled, closes.fill_all(unfilled))


def close_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero closes and missing closes separately, before nulls are filled."""
    return quality.close_quality(inputs.quotes(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three quotes of the sorted table, with truncated names."""
    return quality.preview_rows(inputs.quotes(spark, data_dir))


def top_names_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten names with the most rows."""
    return rankings.top_by_row_count(inputs.quotes(spark, data_dir), "valeur")


def top_codes_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty codes with the most dated rows."""
    return rankings.top_by_row_count(
        inputs.load_dated_closes(spark, data_dir), "code", TOP_CODES_LIMIT
    )


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (session, code) keys that have conflicting quotes."""
    return quality.find_conflicting_quotes(inputs.quotes(spark, data_dir))


def price_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quotes with inconsistent measures, e.g. due to shifted or swapped columns."""
    return quality.audit_price_consistency(inputs.quotes(spark, data_dir))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zero-filling missing closes biases each year's mean and median."""
    return statistics.compute_zero_fill_bias(inputs.quotes(spark, data_dir))


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest deliveries against the stored history per session, before they are merged."""
    return deliveries.reconcile_feed(
        inputs.quotes(spark, data_dir), read_table(spark, data_dir, "quote_feed")
    )
