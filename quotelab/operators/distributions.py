"""Histograms and kernel density estimates (KDE) for the distribution charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from quotelab.functions.numbers import TOLERANCE
from quotelab.operators.frequencies import Frequencies
from quotelab.scaling.joins import skew_safe_join

DEFAULT_BINS = 30
CURVE_POINTS = 200

# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
KERNEL_CUTOFF = 39.0
MIN_DENSITY = 1e-200

# Binning values at this resolution changes a curve by less than 0.2%, even in the far tails.
CELLS_PER_BANDWIDTH = 64

_KDE_PARAM_COLUMNS = ("n_rows", "bandwidth", "low", "high")


def compute_histogram(freqs: Frequencies, bins: int = DEFAULT_BINS) -> DataFrame:
    """Count each group's values in equal-width bins over its own range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant group spans its value +/- 0.5.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = freqs.table.groupBy(*freqs.by).agg(
        (F.min(value) - margin).alias("low"),
        (F.max(value) + margin).alias("high"),
        count("*").alias("n_rows"),
    )
    position = try_divide(value - low, (high - low) / bins)
    binned = freqs.with_figures(ranges).withColumn(
        "slot", least(floor(position + TOLERANCE), lit(bins - 1))
    )
    bin_index = col("slot")
    return _sum_per_bucket(
        binned, [*freqs.by, "low", "high"], col("weight"), bins
    ).select(
        *freqs.by,
        (bin_index + 1).alias("bin"),
        _grid_point(bin_index, bins).alias("bin_low"),
        _grid_point(bin_index + 1, bins).alias("bin_high"),
        col("amount").alias("n_rows"),
    )


def compute_density_curve(
    freqs: Frequencies, points: int = CURVE_POINTS, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute each group's exact Gaussian KDE from its minimum to its maximum, using Scott's rule for the bandwidth.

    ``scaled_count`` is the density scaled to overlay a histogram with ``bins`` bins. A constant group has no curve.
    """
    kde_params = _compute_kde_params(freqs.summary, freqs.by)
    curve = _sum_kernels(freqs.with_figures(kde_params), freqs.by, points)
    scaled_count = col("density") * col("n_rows") * (col("high") - col("low")) / bins
    return curve.select(
        *freqs.by, "point_no", "x", "density", scaled_count.alias("scaled_count")
    )


def approx_density_curve(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = CURVE_POINTS
) -> DataFrame:
    """Approximate the KDE to plotting accuracy, at a cost independent of the number of distinct values.

    Values are pre-aggregated into narrow bins before the shuffle. Representing each bin by its mean cancels the
    first-order binning error.
    """
    summary = df.groupBy(*by).agg(
        count(column).alias("n_rows"),
        stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )
    bin_index = floor(
        try_divide(col(column) - col("low"), col("bandwidth")) * CELLS_PER_BANDWIDTH
    )
    binned = (
        skew_safe_join(
            df.filter(col(column).isNotNull()), _compute_kde_params(summary, by), by
        )
        .groupBy(*by, *_KDE_PARAM_COLUMNS, bin_index.alias("cell"))
        .agg(avg(column).alias("value"), count("*").alias("weight"))
    )
    return _sum_kernels(binned, by, points).select(*by, "point_no", "x", "density")


def _compute_kde_params(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    bandwidth = col("std") * F.pow("n_rows", -1 / 5)
    return summary.select(
        *by,
        "n_rows",
        bandwidth.alias("bandwidth"),
        col("min").alias("low"),
        col("max").alias("high"),
    )


def _sum_kernels(
    weighted_values: DataFrame, by: Sequence[str], points: int
) -> DataFrame:
    """Sum the weighted kernel contributions of each value at the grid points within the kernel cutoff.

    The input is small but CPU-intensive, so it is repartitioned explicitly across the cores: adaptive query
    execution would size the partitions by bytes.
    """
    value, bandwidth, low, high = (
        col(name) for name in ("value", "bandwidth", "low", "high")
    )
    steps = points - 1

    def grid_position(offset: float) -> Column:
        return (value + offset * bandwidth - low) / (high - low) * steps

    first_index = greatest(floor(grid_position(-KERNEL_CUTOFF)), lit(0))
    last_index = least(ceil(grid_position(KERNEL_CUTOFF)), lit(steps))
    exploded = (
        weighted_values.filter((low < high) & (bandwidth > 0))
        .repartition(
            weighted_values.sparkSession.sparkContext.defaultParallelism, *by, value
        )
        .withColumn("slot", explode(sequence(first_index, last_index)))
    )
    x = _grid_point(col("slot"), steps)
    distance = (x - value) / bandwidth
    sums = _sum_per_bucket(
        exploded,
        [*by, *_KDE_PARAM_COLUMNS],
        col("weight") * exp(-distance * distance / 2),
        points,
    )
    density = col("amount") / (col("n_rows") * bandwidth * math.sqrt(2 * math.pi))
    return sums.withColumns(
        {
            "point_no": col("slot") + 1,
            "x": x,
            "density": when(density >= MIN_DENSITY, density).otherwise(0.0),
        }
    )


def _grid_point(index: Column, steps: int) -> Column:
    low, high = col("low"), col("high")
    return when(index == steps, high).otherwise(low + index * ((high - low) / steps))


def _sum_per_bucket(
    df: DataFrame, keys: Sequence[str], amount: Column, n_buckets: int
) -> DataFrame:
    """Sum ``amount`` per key for every ``slot`` from 0 to ``n_buckets - 1``, filling empty buckets with zero."""
    return (
        df.groupBy(*keys, col("slot").cast("int").alias("slot"))
        .agg(F.sum(amount).alias("amount"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("slot", "amount"))).alias("amounts"))
        .withColumn("slot", explode(sequence(lit(0), lit(n_buckets - 1))))
        .select(
            *keys, "slot", zeroifnull(try_element_at("amounts", "slot")).alias("amount")
        )
    )
