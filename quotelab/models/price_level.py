"""A yearly price index that is unaffected by securities entering or leaving the market.

The fixed-effects model ``log close = code effect + year effect`` is fitted by least squares. Demeaning by code
eliminates the code effects, however many there are, and leaves one normal equation per calendar year. Spark builds
those equations in a single pass.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exp,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from quotelab.operators.closes import (
    filter_identified_quotes,
    filter_priced_quotes,
    with_year,
)
from quotelab.scaling.workspace import materialize


def like_for_like_yearly_level(quotes: DataFrame) -> DataFrame:
    """Return each year's ``price_level``, rebased to 100 at the latest of the years connected by shared codes."""
    code_year_stats = materialize(
        with_year(filter_priced_quotes(filter_identified_quotes(quotes)))
        .groupBy("code", "annee")
        .agg(count("*").alias("n_rows"), avg(log("cloture")).alias("level")),
        years=concat_ws(" ", collect_set(col("annee").cast("string"))),
    )
    years = sorted(int(year) for year in code_year_stats.figures["years"].split())
    effects = (
        _solve_year_effects(
            *_build_normal_equations(code_year_stats.table, years)
        ).tolist()
        if years
        else []
    )
    effect_by_year = map_from_arrays(
        lit(years).cast("array<int>"), lit(effects).cast("array<double>")
    )
    return code_year_stats.table.groupBy("annee").agg(
        (100 * exp(effect_by_year[col("annee")])).alias("price_level"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_codes"),
    )


def _build_normal_equations(
    code_year_stats: DataFrame, years: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the year-by-year weight matrix of shared codes, and each year's sum of log closes demeaned by code."""
    n_rows = col("n_rows")
    code_window = Window.partitionBy("code")
    shares = map_from_entries(collect_list(struct("annee", "share")).over(code_window))
    share_by_year = transform(
        lit(years), lambda year: zeroifnull(try_element_at("shares", year))
    )
    equations = (
        code_year_stats.withColumn("share", n_rows / F.sum(n_rows).over(code_window))
        .withColumns(
            {
                "shares": shares,
                "code_level": F.sum(col("share") * col("level")).over(code_window),
            }
        )
        .groupBy("annee")
        .agg(
            Summarizer.sum(array_to_vector(share_by_year), n_rows.cast("double")).alias(
                "ties"
            ),
            F.sum(n_rows * (col("level") - col("code_level"))).alias("excess"),
        )
        .collect()
    )
    equations.sort(key=lambda equation: equation.annee)
    return np.array([row.ties.toArray() for row in equations]), np.array(
        [row.excess for row in equations]
    )


def _solve_year_effects(weights: np.ndarray, demeaned_sums: np.ndarray) -> np.ndarray:
    """Solve for the year effects, fixing the latest year of each connected component at zero."""
    year_indices = np.arange(len(demeaned_sums))
    base_indices = year_indices
    while not np.array_equal(
        base_indices, propagated := np.where(weights > 0, base_indices, 0).max(axis=1)
    ):
        base_indices = propagated
    is_free = base_indices != year_indices
    np.fill_diagonal(weights, 0)
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.zeros(len(demeaned_sums))
    effects[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], demeaned_sums[is_free]
    )
    return effects
