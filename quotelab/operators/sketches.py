"""Single-pass approximate aggregates with known error. Only fixed-size sketches are shuffled, not keys or values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from quotelab.operators.closes import with_year
from quotelab.operators.frequencies import QUARTILES

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def approx_yearly_quartiles(closes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each year's exact count, min and max, and its quartiles to within a relative ``rank_error``."""
    # Target half the allowed error to leave headroom for merging the per-task summaries.
    estimates = percentile_approx(
        "cloture", list(QUARTILES.values()), math.ceil(2 / rank_error)
    )
    return closes.groupBy("annee").agg(
        count("*").alias("n_rows"),
        F.min("cloture").alias("min_close"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("cloture").alias("max_close"),
    )


def approx_distinct_counts(quotes: DataFrame) -> DataFrame:
    """Estimate distinct codes, names, sessions and session-code pairs per year, and for ``all`` years combined.

    The overall row merges the yearly sketches, so the quotes are scanned once.
    """
    distinct_keys = {
        "n_codes": ["code"],
        "n_names": ["valeur"],
        "trading_days": ["seance"],
        "n_pairs": ["code", "seance"],
    }
    # Hash the values first because the HLL sketch ignores empty strings.
    hashes = {
        name: when(isnotnull(columns[0]), xxhash64(*columns))
        for name, columns in distinct_keys.items()
    }
    sketches = [
        hll_sketch_agg(hashes[name], HLL_PRECISION).alias(name)
        for name in distinct_keys
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    return (
        with_year(quotes)
        .groupBy("annee")
        .agg(count("*").alias("n_rows"), *sketches)
        .withColumn("period", explode(array(col("annee").cast("string"), lit("all"))))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def approx_frequent_codes(quotes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the heavy hitters: every code with at least ``min_share`` of the rows, and none with under half of that.

    A frequent-items sketch that tracks ``k`` items has an error of at most about ``3.5 / k`` of the rows. It is
    sized for an error of ``min_share / 5``, and codes with an estimated share of at least ``0.75 * min_share`` are kept.
    """
    share_threshold = 0.75 * min_share
    top_codes = expr(
        f"approx_top_k(code, {math.ceil(2 / min_share)}, {math.ceil(17.5 / min_share)})"
    )
    return (
        quotes.filter(col("code").isNotNull())
        .agg(top_codes.alias("leaders"), count("*").alias("total_rows"))
        .select(inline("leaders").alias("code", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= share_threshold * col("total_rows"))
    )
