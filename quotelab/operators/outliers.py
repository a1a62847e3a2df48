"""Box plot statistics and outlier detection using interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from quotelab.functions.numbers import TOLERANCE
from quotelab.operators.frequencies import QUARTILES, Frequencies, count_values
from quotelab.scaling.joins import skew_safe_join

# The distance of a fence from its quartile, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``fence_low`` and ``fence_high`` to rows with ``q1`` and ``q3``."""
    q1, q3 = col("q1"), col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return quartiles.withColumns({"fence_low": q1 - margin, "fence_high": q3 + margin})


def compute_fences(freqs: Frequencies) -> DataFrame:
    """Compute ``n_rows``, the exact quartiles and the IQR fences per group."""
    return with_fences(freqs.summary.select(*freqs.by, "n_rows", *QUARTILES))


def outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value outside the fences, otherwise null."""
    distance_below = col("fence_low") - value
    distance_above = value - col("fence_high")
    return when(distance_below > TOLERANCE, "low").when(
        distance_above > TOLERANCE, "high"
    )


def compute_box_stats(freqs: Frequencies) -> DataFrame:
    """Compute the quartiles, whisker ends and outlier count per group. Whiskers never end inside the box."""
    value = col("value")
    is_inlier = outlier_side(col("value")).isNull()
    return (
        freqs.with_figures(compute_fences(freqs))
        .groupBy(*freqs.by, "n_rows", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("n_outliers"),
        )
    )


def filter_outside_fences(
    df: DataFrame, column: str, fences: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Keep the rows outside their group's fences (see :func:`compute_fences`), adding the fences and ``side``."""
    joined = skew_safe_join(
        df, fences.select(*by, "n_rows", "fence_low", "fence_high"), by
    ).drop("n_rows")
    return joined.withColumn("side", outlier_side(col(column))).filter(
        col("side").isNotNull()
    )


def find_iqr_outliers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows that are IQR outliers within their own group."""
    return filter_outside_fences(
        df, column, compute_fences(count_values(df, column, by)), by
    )
