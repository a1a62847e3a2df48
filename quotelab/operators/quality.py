"""Summary statistics and data quality reports on missing or inconsistent values in a quotes table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    split,
    struct,
    substring,
    try_divide,
    when,
)

from quotelab.functions.dates import parse_strict_date
from quotelab.functions.numbers import finite_or_null, total
from quotelab.operators.cleaning import has_key, nullify_non_finite, trim_identifiers
from quotelab.operators.closes import with_year
from quotelab.operators.rankings import rank_top_n
from quotelab.scaling.workspace import add_pushdown_barrier
from quotelab.schema import COUNT_COLUMNS, MEASURE_COLUMNS, PRICE_COLUMNS, SORT_COLUMNS

PREVIEW_NAME_LENGTH = 30


def dataset_overview(quotes: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, trading days, distinct names, total volume and total trades."""
    return quotes.agg(*overview_aggregates())


def overview_aggregates() -> list[Column]:
    """Return the aggregates for :func:`dataset_overview`. A total is null if invalid counts overflow 64 bits."""
    volume, trades = map(total, COUNT_COLUMNS)
    return [
        count("*").alias("n_rows"),
        F.min("seance").alias("first_seance"),
        F.max("seance").alias("last_seance"),
        count_distinct("seance").alias("trading_days"),
        count_distinct("valeur").alias("n_names"),
        volume.alias("total_volume"),
        trades.alias("total_trades"),
    ]


def count_date_validity(df: DataFrame) -> DataFrame:
    """Return one row counting the session strings that are and are not valid ``D/M/YYYY`` dates."""
    n_rows = count("*")
    n_valid = count(parse_strict_date(col("seance")))
    return df.agg(
        n_rows.alias("n_rows"),
        n_valid.alias("n_valid"),
        (n_rows - n_valid).alias("n_invalid"),
        _percent(n_valid, n_rows).alias("valid_pct"),
    )


def list_distinct_years(df: DataFrame) -> DataFrame:
    """Return the distinct calendar years in ascending order."""
    return with_year(df).select("annee").distinct().orderBy("annee")


def year_distribution(df: DataFrame) -> DataFrame:
    """Return each year's row count and percentage of all dated rows, along with the overall year range."""
    year_counts = with_year(df).groupBy("annee").agg(count("*").alias("n_rows"))
    overall = year_counts.agg(
        sort_array(collect_list(struct("annee", "n_rows"))).alias("years"),
        F.sum("n_rows").alias("n_dated"),
        F.min("annee").alias("first_year"),
        F.max("annee").alias("last_year"),
    )
    pct = _percent(col("n_rows"), col("n_dated")).alias("pct")
    return overall.select(inline("years"), "*").select(
        "annee", "n_rows", pct, "first_year", "last_year"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with the count and percentage of null or non-finite values."""
    null_counts = [count_if(isnull(name)).alias(name) for name in df.columns]
    return (
        nullify_non_finite(df)
        .agg(count("*").alias("n_rows"), *null_counts)
        .unpivot("n_rows", df.columns, "column_name", "n_missing")
        .select(
            "column_name",
            "n_missing",
            _percent(col("n_missing"), col("n_rows")).alias("missing_pct"),
        )
    )


def build_null_fill_report(unfilled: DataFrame, filled: DataFrame) -> DataFrame:
    """Run :func:`profile_nulls` on the same rows and columns at each ``step``: ``before`` and ``after`` filling."""
    before = profile_nulls(unfilled).select(lit("before").alias("step"), "*")
    return before.union(profile_nulls(filled).select(lit("after"), "*"))


def close_quality_aggregates() -> list[Column]:
    """Return the ``zero_closes`` and ``null_closes`` aggregates."""
    close = col("cloture")
    return [
        count_if(close == 0).alias("zero_closes"),
        count_if(finite_or_null(close).isNull()).alias("null_closes"),
    ]


def close_quality(quotes: DataFrame) -> DataFrame:
    """Return one row counting the zero and missing closes before any null filling."""
    return quotes.agg(count("*").alias("n_rows"), *close_quality_aggregates())


def preview_rows(quotes: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows in sort order, with truncated company names."""
    company = coalesce(substring("valeur", 1, PREVIEW_NAME_LENGTH), lit("N/A"))
    first_rows = rank_top_n(
        nullify_non_finite(quotes), [asc_nulls_last(name) for name in SORT_COLUMNS], n
    )
    return first_rows.select(
        "place", "seance", company.alias("company"), "cloture", "quantite_negociee"
    )


def find_conflicting_quotes(quotes: DataFrame) -> DataFrame:
    """Find the session and code pairs with conflicting measures, which deduplication does not remove."""
    keyed = trim_identifiers(nullify_non_finite(quotes)).filter(has_key())
    return (
        keyed.groupBy("seance", "code", *MEASURE_COLUMNS)
        .count()
        .groupBy("seance", "code")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("cloture").alias("min_close"),
            F.max("cloture").alias("max_close"),
        )
        .filter(col("n_versions") > 1)
    )


def audit_price_consistency(quotes: DataFrame) -> DataFrame:
    """Return the quotes that fail consistency checks, listed in ``faults``. Only positive prices are compared."""
    open_price, close, low, high = (
        when(col(name) > 0, col(name)) for name in PRICE_COLUMNS
    )
    zero_volume, zero_trades = (col(name) == 0 for name in COUNT_COLUMNS)
    checks = {
        "negative": least(*MEASURE_COLUMNS) < 0,
        "low_above_high": low > high,
        "open_outside": (open_price < low) | (open_price > high),
        "close_outside": (close < low) | (close > high),
        "counts_disagree": zero_volume != zero_trades,
    }
    violations = concat_ws(
        " ", *(when(failed, check_name) for check_name, failed in checks.items())
    )
    checked = add_pushdown_barrier(
        nullify_non_finite(quotes).withColumn("faults", violations), "faults"
    )
    return checked.filter(col("faults") != "").withColumn(
        "faults", split("faults", " ")
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(100.0 * numerator, denominator)
