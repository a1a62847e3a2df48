"""Parse, infer and fill dates in a string ``seance`` column. The raw string is kept as ``seance_orig``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when, year

from quotelab.functions.dates import CENTURY_PIVOT, parse_date, parse_date_time
from quotelab.functions.free_dates import (
    tokenize_date,
    infer_date,
    strip_tuesday_abbreviation,
)
from quotelab.operators.row_order import with_fill_values
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import add_pushdown_barrier


def normalize_dates(df: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Parse dates in mixed formats. Two-digit years up to ``pivot`` mean 20xx; unparseable dates become null."""
    raw_date = col("seance")
    return df.withColumns(
        {"seance_orig": raw_date, "seance": parse_date(raw_date, pivot=pivot)}
    )


def infer_dates(df: DataFrame) -> DataFrame:
    """Normalise dates, and infer those that match no known format.

    ``reading`` records how each date was parsed, so that inferred dates can be audited or filtered out: ``listed``,
    ``day_first``, ``month_first`` or ``year_first``, or else ``unreadable`` or ``absent`` if the date is null.
    """
    raw_date = col("seance_orig")
    is_known_format = col("seance").isNotNull()
    inferred_format = coalesce("guess.reading", lit("unreadable"))
    return (
        normalize_dates(df)
        .withColumn("words", when(~is_known_format, tokenize_date(raw_date)))
        .withColumn("words", strip_tuesday_abbreviation(col("words")))
        .withColumn("guess", infer_date(col("words")))
        .withColumn(
            "reading",
            when(is_known_format, "listed")
            .when(raw_date.isNull(), "absent")
            .otherwise(inferred_format),
        )
        .withColumn("seance", coalesce("seance", "guess.date"))
        .drop("words", "guess")
    )


def repair_month_first_dates(df: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Return corrected dates for the rows that are misparsed because their file uses a month-first format.

    A file is month-first if more of its slash-separated dates parse only as month-first than only as day-first. Its
    rows where the two parses differ are returned, with the correct date as ``seance`` and the default parse as
    ``day_first_seance``.
    """
    raw_date = col("seance")
    month_first = col("seance")
    day_first = col("day_first_seance")
    parsed = df.select(
        "path",
        "row_no",
        raw_date.alias("seance_orig"),
        parse_date(raw_date, ["M/D/YYYY", "M/D/YY"], pivot).alias("seance"),
        parse_date(raw_date, ["D/M/YYYY", "D/M/YY"], pivot).alias("day_first_seance"),
    )
    # Dates valid in both formats add to both counts, so only unambiguous dates affect the comparison.
    file_counts = parsed.groupBy("path").agg(
        count(month_first).alias("n_rows"), count(day_first).alias("n_day_first")
    )
    ambiguous = add_pushdown_barrier(parsed, "seance", "day_first_seance").filter(
        month_first != day_first
    )
    month_first_files = file_counts.filter(col("n_rows") > col("n_day_first"))
    return skew_safe_join(ambiguous, month_first_files, ["path"]).select(
        *parsed.columns
    )


def fill_dates(df: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Parse dates with their time of day, then forward-fill and backfill unparseable ones within each file.

    Adds the year ``annee`` and the ``origin`` of the date: ``own``, ``forward``, ``backward`` or ``none``.
    """
    raw_date = col("seance")
    parsed = df.withColumns(
        {"seance_orig": raw_date, "seance": parse_date_time(raw_date, pivot)}
    )
    origin = (
        when(col("seance").isNotNull(), "own")
        .when(col("latest").isNotNull(), "forward")
        .when(col("first").isNotNull(), "backward")
        .otherwise("none")
    )
    filled_date = coalesce("latest", "first")
    return (
        with_fill_values(parsed, "seance")
        .withColumns(
            {"seance": filled_date, "annee": year(filled_date), "origin": origin}
        )
        .drop("latest", "first")
    )
