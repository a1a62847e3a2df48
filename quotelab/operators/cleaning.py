"""Validate and deduplicate extracted quotes. The transformations support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from quotelab.functions.numbers import finite_or_null
from quotelab.functions.text import trim
from quotelab.scaling.copies import deduplicate
from quotelab.schema import AMOUNT_COLUMNS, IDENTIFIER_COLUMNS, QUOTE_COLUMNS


def nullify_non_finite(quotes: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null, so that they count as missing and do not corrupt sums."""
    return quotes.withColumns(
        {
            name: finite_or_null(col(name))
            for name in AMOUNT_COLUMNS
            if name in quotes.columns
        }
    )


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null session date."""
    return df.filter(col("seance").isNotNull())


def is_complete() -> Column:
    """Check that a quote's code and name are both non-null. Empty strings are accepted."""
    return col("code").isNotNull() & col("valeur").isNotNull()


def has_key() -> Column:
    """Check that a quote has a session date and a code, the key used to match its versions."""
    return col("seance").isNotNull() & col("code").isNotNull()


def deduplicate_complete_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the complete quotes and deduplicate them by exact match on all eleven columns."""
    # Adding zero normalizes -0.0 to 0.0, which the streaming state store would treat as different keys.
    amounts = {name: finite_or_null(col(name)) + 0.0 for name in AMOUNT_COLUMNS}
    return deduplicate(
        quotes.filter(is_complete()).select(*QUOTE_COLUMNS).withColumns(amounts)
    )


def trim_identifiers(quotes: DataFrame) -> DataFrame:
    """Trim whitespace from the group, code and name columns."""
    return quotes.withColumns(
        {name: trim(col(name)) for name in IDENTIFIER_COLUMNS if name in quotes.columns}
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Drop incomplete quotes and exact duplicates, then trim. Rows that differ only by padding are all kept."""
    return trim_identifiers(deduplicate_complete_quotes(quotes))


def cleaning_audit(quotes: DataFrame) -> DataFrame:
    """Return one row with the quote counts before and after :func:`clean_quotes`, and the rows removed per rule."""
    duplicate_counts = nullify_non_finite(quotes).groupBy(*QUOTE_COLUMNS).count()
    counts = duplicate_counts.agg(
        zeroifnull(F.sum("count")).alias("rows_before"),
        zeroifnull(F.sum(when(~is_complete(), col("count")))).alias("incomplete_rows"),
        count_if(is_complete()).alias("rows_after"),
    )
    return _build_audit_row(counts)


def audit_cleaning_from_counts(
    quotes: DataFrame, cleaned: DataFrame, validated: bool = True
) -> DataFrame:
    """Build the :func:`cleaning_audit` row from plain row counts, for when the cleaned table is already stored."""
    n_incomplete = count_if(lit(validated) & ~is_complete())
    counts = quotes.agg(
        count("*").alias("rows_before"), n_incomplete.alias("incomplete_rows")
    )
    return _build_audit_row(
        counts.withColumn("rows_after", cleaned.agg(count("*")).scalar())
    )


def _build_audit_row(counts: DataFrame) -> DataFrame:
    n_removed = col("rows_before") - col("rows_after")
    return counts.select(
        "rows_before",
        "incomplete_rows",
        (n_removed - col("incomplete_rows")).alias("repeated_rows"),
        n_removed.alias("rows_removed"),
        "rows_after",
    )
