"""Robust statistics computed by iteratively removing IQR outliers until none remain."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when
from pyspark.sql.types import DoubleType, IntegerType, LongType

from quotelab.functions.numbers import TOLERANCE
from quotelab.operators.frequencies import Frequencies, quartile_aggregates
from quotelab.operators.outliers import IQR_MULTIPLIER, outlier_side, with_fences
from quotelab.scaling.cumulative import with_cumulative_sums, groups_fit_in_task
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import materialize, stage_to_parquet
from quotelab.schema import build_schema

_TRIM_STAT_TYPES = {
    "n_rounds": IntegerType(),
    **dict.fromkeys(("n_kept", "n_removed"), LongType()),
    **dict.fromkeys(("mean_close", "min_close", "max_close"), DoubleType()),
}


def trim_outliers_iteratively(prices: Frequencies) -> DataFrame:
    """Trim each group's outliers and return the kept and removed counts, with the mean, min and max of the kept closes.

    ``n_rounds`` counts the iterations that removed something, and has no upper limit. If each group's distinct
    prices fit in one task, that task runs all iterations locally. Otherwise every iteration is a distributed job.
    """
    trim_fn = (
        _trim_with_pandas
        if groups_fit_in_task(prices.counts, prices.by)
        else _trim_distributed
    )
    return trim_fn(prices)


def _trim_with_pandas(prices: Frequencies) -> DataFrame:
    def trim_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        values = group["value"].to_numpy()
        weights = group["weight"].to_numpy()
        n_rounds = 0
        while True:
            ranks = np.cumsum(weights)
            positions = np.array([0.25, 0.75]) * (ranks[-1] - 1)
            lower, upper = values[
                np.searchsorted(
                    ranks, [np.floor(positions), np.ceil(positions)], "right"
                )
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            fence_offset = IQR_MULTIPLIER * (q3 - q1)
            is_outlier = (
                np.maximum(q1 - fence_offset - values, values - (q3 + fence_offset))
                > TOLERANCE
            )
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            n_rounds = n_rounds + 1
        counts = n_rounds, weights.sum(), group["weight"].sum() - weights.sum()
        return pd.DataFrame(
            [
                (
                    *key,
                    *counts,
                    np.average(values, weights=weights),
                    values[0],
                    values[-1],
                )
            ]
        )

    key_types = {name: prices.table.schema[name].dataType for name in prices.by}
    return prices.table.groupBy(*prices.by).applyInPandas(
        trim_group, build_schema(**key_types, **_TRIM_STAT_TYPES)
    )


def _trim_distributed(prices: Frequencies) -> DataFrame:
    """Trim outliers with one distributed job per iteration, sorting the prices only once.

    A group's kept values always form a contiguous rank range: the ``n_rows`` after the first ``n_below``. Each
    iteration therefore only scans the ranked prices and writes one state row per group.
    """
    group_cols = prices.by
    value = col("value")
    weight = col("weight")
    ranked = stage_to_parquet(
        with_cumulative_sums(prices.counts, group_cols, ["value"], weight=weight),
        "ranks",
    )
    rank = col("running_weight") - col("n_below")
    side = outlier_side(value)
    state_cols = [*group_cols, "n_below", "n_rows", "n_rounds"]

    def filter_to_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
        return skew_safe_join(ranked, rank_ranges, group_cols).where(
            rank.between(1, col("n_rows"))
        )

    kept_value = when(side.isNull(), value)
    n_kept = F.sum(when(side.isNull(), weight))
    next_state_aggs = {
        "n_below": F.max("n_below") + F.sum(when(side == "low", weight).otherwise(0)),
        "n_rows": n_kept,
        "n_rounds": F.max(col("n_rounds") + side.isNotNull().cast("int")),
        "n_removed": F.max("total_weight") - n_kept,
        "mean_close": F.sum(kept_value * weight) / n_kept,
        "min_close": F.min(kept_value),
        "max_close": F.max(kept_value),
        "has_changed": count(side) > 0,
    }
    state = ranked.groupBy(*group_cols).agg(F.sum(weight).alias("n_rows"))
    state = state.withColumns({"n_below": lit(0), "n_rounds": lit(0)})
    while True:
        quartiles = (
            filter_to_rank_ranges(state.select(*state_cols))
            .groupBy(*state_cols)
            .agg(*quartile_aggregates(rank, col("n_rows")))
        )
        grouped = filter_to_rank_ranges(with_fences(quartiles)).groupBy(*group_cols)
        agg_exprs = (expr.alias(name) for name, expr in next_state_aggs.items())
        trimmed = materialize(
            grouped.agg(*agg_exprs), any_changed=bool_or("has_changed")
        )
        state = trimmed.table
        if not trimmed.figures["any_changed"]:
            return state.withColumnRenamed("n_rows", "n_kept").select(
                *group_cols, *_TRIM_STAT_TYPES
            )
