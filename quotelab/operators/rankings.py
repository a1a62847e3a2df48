"""Rankings of codes and names. Ranks (``place``) are consecutive from 1, and ties go to the smaller key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    lag,
    monotonically_increasing_id,
    row_number,
    when,
)

from quotelab.scaling.cumulative import with_row_number
from quotelab.scaling.workspace import materialize

# Round means to this many decimals before ranking, so floating-point summation order cannot affect a rank.
TIE_DECIMALS = 9


def rank_top_n(df: DataFrame, order_by: list[Column], places: int) -> DataFrame:
    """Return the top ``places`` rows with their rank in ``place``. Each task emits only its local top rows."""
    # Within a single partition, the generated ids are consecutive from 0 in row order.
    top_rows = df.orderBy(*order_by).limit(places).coalesce(1)
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_by_row_count(df: DataFrame, key: str, places: int = 10) -> DataFrame:
    """Return the non-null values of ``key`` with the most rows."""
    counts = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("n_rows"))
    )
    return rank_top_n(counts, [desc("n_rows"), asc(key)], places)


def compute_mean_closes(closes: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``mean_close`` of each group. Also supports streaming DataFrames."""
    return closes.groupBy(*keys).agg(avg("cloture").alias("mean_close"))


def top_by_mean_close(closes: DataFrame, key: str, places: int = 10) -> DataFrame:
    """Return the non-null values of ``key`` with the highest mean close."""
    return rank_top_n(
        compute_mean_closes(closes.filter(col(key).isNotNull()), key),
        _mean_close_ordering(key),
        places,
    )


def top_codes_per_year(code_means: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's top codes, given the output of :func:`compute_mean_closes` by ``annee`` and ``code``.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a year's codes.
    """
    rank = row_number().over(
        Window.partitionBy("annee").orderBy(*_mean_close_ordering("code"))
    )
    return code_means.select("annee", rank.alias("place"), "code", "mean_close").filter(
        col("place") <= places
    )


def yearly_rank_changes(code_means: DataFrame) -> DataFrame:
    """Rank every code within each year and compute its rank change from the previous calendar year."""
    ranked = with_row_number(
        materialize(code_means), ["annee"], _mean_close_ordering("code"), "place"
    )
    window = Window.partitionBy("code").orderBy("annee")
    previous_rank = when(
        lag("annee").over(window) == col("annee") - 1, lag("place").over(window)
    )
    return (
        ranked.select("annee", "code", "mean_close", col("place").cast("int"))
        .withColumn("previous_place", previous_rank)
        .withColumn("places_gained", col("previous_place") - col("place"))
    )


def _mean_close_ordering(key: str) -> list[Column]:
    return [F.round("mean_close", TIE_DECIMALS).desc(), asc(key)]
