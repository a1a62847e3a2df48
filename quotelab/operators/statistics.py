"""Summary statistics and trends of prepared closes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    month,
    stddev_samp,
    unix_date,
    when,
    zeroifnull,
)

from quotelab.functions.numbers import finite_or_null, round_half_even
from quotelab.operators.closes import with_year
from quotelab.operators.frequencies import QUARTILES, Frequencies, count_values


def close_stats(price_freqs: Frequencies) -> DataFrame:
    """Compute the count, mean, median, standard deviation, min and max of each group's closes, to two decimals."""
    stat_names = ("mean", "median", "std", "min", "max")
    rounded_stats = (
        round_half_even(col(name)).alias(f"{name}_close") for name in stat_names
    )
    return price_freqs.summary.select(*price_freqs.by, "n_rows", *rounded_stats)


def compute_yearly_close_stats(
    closes: DataFrame, price_freqs: Frequencies | None = None
) -> DataFrame:
    """Compute each year's close statistics and distinct code count. Pass ``price_freqs`` to reuse yearly frequencies."""
    price_freqs = price_freqs or count_values(closes, "cloture", ["annee"])
    code_counts = closes.groupBy("annee").agg(count_distinct("code").alias("n_codes"))
    return close_stats(price_freqs).join(code_counts, "annee")


def describe(freqs: Frequencies) -> DataFrame:
    """Compute each group's count, mean, standard deviation, min, quartiles and max, to two decimals."""
    stat_names = ("mean", "std", "min", *QUARTILES, "max")
    return freqs.summary.select(
        *freqs.by,
        col("n_rows").alias("n_values"),
        *(
            round_half_even(col(name)).alias(
                name if name in QUARTILES else f"{name}_value"
            )
            for name in stat_names
        ),
    )


def describe_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Describe numeric and date columns in one pass. Dates become epoch days and have a null standard deviation."""
    date_cols = [name for name, dtype in df.dtypes if dtype == "date"]
    numeric_df = df.withColumns({name: unix_date(name) for name in date_cols})
    unpivoted = numeric_df.unpivot(
        [], list(columns), "column_name", "value"
    ).withColumn("value", finite_or_null(col("value")))
    column_names = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    return (
        column_names.join(
            describe(count_values(unpivoted, "value", ["column_name"])),
            "column_name",
            "left",
        )
        .withColumn(
            "std_value", when(~col("column_name").isin(date_cols), col("std_value"))
        )
        .fillna(0, ["n_values"])
    )


def compute_yearly_moments(closes: DataFrame) -> DataFrame:
    """Compute each year's count and unrounded mean, standard deviation, min and max. Supports streaming input."""
    return closes.groupBy("annee").agg(
        count("*").alias("n_rows"),
        avg("cloture").alias("mean_close"),
        stddev_samp("cloture").alias("std_close"),
        F.min("cloture").alias("min_close"),
        F.max("cloture").alias("max_close"),
    )


def compute_yearly_mean_trend(closes: DataFrame) -> DataFrame:
    """Return the mean close by year, with the min, max and row count."""
    return compute_yearly_moments(closes).select(
        "annee", "mean_close", "min_close", "max_close", "n_rows"
    )


def monthly_means(closes: DataFrame) -> DataFrame:
    """Compute the row count and mean close for each month that has data."""
    by_month = closes.groupBy("annee", month("seance").alias("mois"))
    return by_month.agg(count("*").alias("n_rows"), avg("cloture").alias("mean_close"))


def compute_monthly_mean_trend(closes: DataFrame) -> DataFrame:
    """Return the monthly means, flagged ``sufficient`` for a trend if their year has more than one month of data."""
    return monthly_means(closes).withColumn(
        "sufficient", count("*").over(Window.partitionBy("annee")) > 1
    )


def compute_zero_fill_bias(quotes: DataFrame) -> DataFrame:
    """Compare each year's mean and median close with missing closes zero-filled and with them excluded."""
    close_counts = (
        with_year(quotes)
        .groupBy("annee", finite_or_null(col("cloture")).alias("observed"))
        .count()
    )
    unpivoted = close_counts.withColumn("filled", zeroifnull("observed")).unpivot(
        ["annee", "count"], ["filled", "observed"], "basis", "cloture"
    )
    summary = count_values(
        unpivoted, "cloture", ["annee", "basis"], weight="count"
    ).summary

    def pivot_stat(name: str, basis: str) -> Column:
        return F.max(when(col("basis") == basis, col(name)))

    return summary.groupBy("annee").agg(
        pivot_stat("n_rows", "filled").alias("n_rows"),
        (
            pivot_stat("n_rows", "filled")
            - zeroifnull(pivot_stat("n_rows", "observed"))
        ).alias("n_missing"),
        *(
            pivot_stat(name, basis).alias(f"{name}_{basis}")
            for name in ("mean", "median")
            for basis in ("filled", "observed")
        ),
    )
