"""Prepare closing prices for analysis.

The yearly and overall analyses fill missing closes with zero, which lowers means and minima; the statistics
functions themselves never fill missing values. Per-security analyses use valid prices only.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, year, zeroifnull
from pyspark.sql.types import StringType

from quotelab.functions.dates import parse_strict_date
from quotelab.functions.numbers import finite_or_null, is_valid_price, sum_counts
from quotelab.functions.text import null_if_empty
from quotelab.operators.cleaning import drop_undated, trim_identifiers
from quotelab.scaling.workspace import add_pushdown_barrier
from quotelab.schema import CLOSE_COLUMNS

# Placeholder for a missing code or name, because the yearly analysis fills every column with zero.
TEXT_FILL_VALUE = "0.0"


def select_closes(quotes: DataFrame) -> DataFrame:
    """Select the session, code, name and close, converting empty strings and non-finite closes to null."""
    missing_columns = [name for name in CLOSE_COLUMNS if name not in quotes.columns]
    if missing_columns:
        raise ValueError(
            f"Missing columns: {', '.join(missing_columns)}. Available: {', '.join(quotes.columns)}"
        )
    closes = quotes.select(*CLOSE_COLUMNS)
    string_columns = {
        name: null_if_empty(col(name))
        for name, dtype in closes.dtypes
        if dtype == "string"
    }
    return closes.withColumns(
        string_columns | {"cloture": finite_or_null(col("cloture"))}
    )


def fill_close(quotes: DataFrame) -> DataFrame:
    """Replace null and non-finite closes with zero, leaving all other columns unchanged."""
    return quotes.withColumn("cloture", zeroifnull(finite_or_null(col("cloture"))))


def fill_all(closes: DataFrame) -> DataFrame:
    """Fill missing closes with zero and null strings with ``TEXT_FILL_VALUE``."""
    return fill_close(closes).fillna(TEXT_FILL_VALUE)


def with_session_dates(closes: DataFrame) -> DataFrame:
    """Parse the session column as a date if it is a string. Values that are not ``D/M/YYYY`` become null."""
    if closes.schema["seance"].dataType == StringType():
        return add_pushdown_barrier(
            closes.withColumn("seance", parse_strict_date(col("seance"))), "seance"
        )
    return closes


def overall_closes(quotes: DataFrame) -> DataFrame:
    """Return all rows with session dates parsed and missing closes filled with zero."""
    return with_session_dates(fill_close(select_closes(quotes)))


def yearly_closes(quotes: DataFrame) -> DataFrame:
    """Return the dated rows with their year as ``annee`` and all missing values filled with zero."""
    return with_year(with_session_dates(fill_all(select_closes(quotes))))


def with_year(df: DataFrame) -> DataFrame:
    """Drop undated rows and add the calendar year as ``annee``."""
    return drop_undated(df).withColumn("annee", year("seance"))


def filter_identified_quotes(quotes: DataFrame) -> DataFrame:
    """Trim the identifiers and keep the quotes with a non-empty security code."""
    return trim_identifiers(quotes).filter(col("code") != "")


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quotes whose close is a valid price."""
    return quotes.filter(is_valid_price(col("cloture")))


def aggregate_daily_closes(quotes: DataFrame) -> DataFrame:
    """Aggregate the quotes with a valid close into a mean close and a volume subtotal per security and session.

    Each security ends up with at most one row per calendar day, so its series fits in a single window partition.
    """
    return (
        drop_undated(filter_priced_quotes(filter_identified_quotes(quotes)))
        .groupBy("code", "seance")
        .agg(
            avg("cloture").alias("cloture"),
            sum_counts("quantite_negociee").alias("volume"),
        )
    )
