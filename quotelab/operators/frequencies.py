"""Exact statistics computed from a frequency table.

Prices move in ticks, so partial aggregation reduces any number of quotes to a small table before the shuffle,
and even a price that accounts for a third of the rows becomes a single row. All statistics of a report then read
that table instead of the quotes. The table does not have to be small: ranks come from a distributed cumulative
sum, whereas Spark's ``percentile`` would hold all distinct values of a group in the memory of one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from quotelab.scaling.cumulative import with_cumulative_sums
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import MaterializedTable, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Frequencies:
    """Frequency table holding the ``weight`` (row count) of each ``value``, grouped by the ``by`` columns."""

    counts: MaterializedTable
    by: tuple[str, ...]
    stored_summary: MaterializedTable | None = None

    @property
    def table(self) -> DataFrame:
        """The counts as a DataFrame with one row per group and value."""
        return self.counts.table

    def summarised(self) -> "Frequencies":
        """Return a copy with the summary materialized, for reuse across reports."""
        return replace(self, stored_summary=materialize(self.summary))

    def with_figures(self, group_stats: DataFrame) -> DataFrame:
        """Join numeric per-group statistics, which must include ``n_rows``, to the table with a skew-safe join."""
        size_source = self.stored_summary or self.counts
        max_bytes = (
            size_source.n_bytes + 8 * len(group_stats.columns) * size_source.n_rows
        )
        return skew_safe_join(self.table, group_stats, self.by, max_bytes=max_bytes)

    @property
    def summary(self) -> DataFrame:
        """Per-group ``n_rows``, ``mean``, sample ``std``, ``min``, ``q1``, ``median``, ``q3`` and ``max``.

        Without grouping columns the result always has one row, even for an empty table.
        """
        if self.stored_summary:
            return self.stored_summary.table
        value, weight = col("value"), col("weight")
        ranked = with_cumulative_sums(
            self.counts, self.by, ["value"], weight=weight, mass=weight * value
        )
        mean = col("total_mass") / col("total_weight")
        sum_of_squares = F.sum(weight * (value - mean) * (value - mean))
        return ranked.groupBy(*self.by).agg(
            zeroifnull(F.sum(weight)).alias("n_rows"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
            F.min(value).alias("min"),
            *quartile_aggregates(col("running_weight"), col("total_weight")),
            F.max(value).alias("max"),
        )


def count_values(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> Frequencies:
    """Count a column's non-null values, which must be finite. ``weight`` names an optional integer weight column."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, col(column).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("weight"))
    )
    return Frequencies(materialize(counts), tuple(by))


def quartile_aggregates(rank: Column, n_rows: Column) -> list[Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregates, where ``rank`` counts the rows at or below each ``value``.

    Quantile ``q`` is linearly interpolated at the zero-based position ``q * (n_rows - 1)`` of the sorted values.
    """
    value = col("value")

    def quantile(q: float) -> Column:
        position = (n_rows - 1) * q
        lower, upper = (
            F.min(when(rank > index, value))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return [quantile(q).alias(name) for name, q in QUARTILES.items()]
