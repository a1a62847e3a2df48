"""Test that sketches and approximations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sin, sqrt, when

from quotelab.operators import sketches
from quotelab.operators.distributions import approx_density_curve, compute_density_curve
from quotelab.operators.frequencies import count_values
from quotelab.queries import market, prices
from tests.helpers import load, to_tuples


@pytest.fixture
def quotes(data_dir):
    return load(data_dir, "daily_quotes")


@pytest.fixture
def closes_by_year(quotes):
    yearly_closes = defaultdict(list)
    for quote in quotes:
        if quote["seance"]:
            close = quote["cloture"]
            yearly_closes[quote["seance"].year].append(
                close if close and math.isfinite(close) else 0.0
            )
    return {year: np.array(closes) for year, closes in yearly_closes.items()}


def test_quartiles_are_within_rank_error(spark, data_dir, closes_by_year):
    result = to_tuples(prices.approx_yearly_quartiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(closes_by_year)
    for year, n_rows, *quantiles in result:
        closes = closes_by_year[year]
        assert (n_rows, quantiles[0], quantiles[-1]) == (
            len(closes),
            closes.min(),
            closes.max(),
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75), quantiles[1:4]):
            assert (closes < estimate).sum() <= (probability + 0.001) * n_rows + 1
            assert (closes <= estimate).sum() >= (probability - 0.001) * n_rows - 1


def test_density_error_is_within_one_percent_of_peak(spark, data_dir, closes_by_year):
    result = sorted(to_tuples(prices.approx_yearly_density(spark, data_dir)))
    non_constant_closes = {
        year: closes
        for year, closes in closes_by_year.items()
        if closes.min() < closes.max()
    }
    assert [row[:2] for row in result] == [
        (year, point) for year in sorted(non_constant_closes) for point in range(1, 201)
    ]
    for year, closes in non_constant_closes.items():
        x, density = np.array([row[2:] for row in result if row[0] == year]).T
        bandwidth = closes.std(ddof=1) * len(closes) ** -0.2
        exact = np.exp(-(((x[:, None] - closes) / bandwidth) ** 2) / 2).mean(axis=1) / (
            bandwidth * math.tau**0.5
        )
        assert x == pytest.approx(np.linspace(closes.min(), closes.max(), 200))
        assert np.abs(density - exact).max() <= 0.01 * exact.max()


def test_density_is_accurate_when_peak_falls_between_grid_points(spark):
    value = (
        when(col("id") == 0, -1002.5).when(col("id") == 1, 1000.0).otherwise(sin("id"))
    )
    df = spark.range(20_000).select(value.alias("value"))
    exact = np.array(
        sorted(to_tuples(compute_density_curve(count_values(df, "value"))))
    )[:, 2]
    estimated = np.array(sorted(to_tuples(approx_density_curve(df, "value"))))[:, 2]
    assert np.abs(estimated - exact).max() <= 0.002 * exact.max()


def test_distinct_counts_are_within_five_percent(spark, data_dir, quotes):
    rows_by_period = defaultdict(list)
    for quote in filter(lambda quote: quote["seance"], quotes):
        quote_key = None if quote["code"] is None else (quote["seance"], quote["code"])
        for period in (str(quote["seance"].year), "all"):
            rows_by_period[period].append(
                (quote["code"], quote["valeur"], quote["seance"], quote_key)
            )
    result = to_tuples(market.approx_distinct_counts(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(rows)) for period, rows in rows_by_period.items()
    )
    for period, _, *estimates in result:
        exact = [len(set(values) - {None}) for values in zip(*rows_by_period[period])]
        assert estimates == pytest.approx(exact, rel=0.05)


def assert_frequent_code_estimates(result, counts):
    total = counts.total()
    estimates = {code: estimate for code, estimate, _ in result}
    assert {row[2] for row in result} == {total}
    assert {
        code for code, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for code, estimate in estimates.items():
        assert counts[code] >= 0.0005 * total
        assert abs(estimate - counts[code]) <= 0.0005 * total


def test_finds_all_frequent_codes(spark, data_dir, quotes):
    counts = Counter(quote["code"] for quote in quotes if quote["code"] is not None)
    assert_frequent_code_estimates(
        to_tuples(market.approx_frequent_codes(spark, data_dir)), counts
    )


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, floor(sqrt(row_id)))
        .otherwise(row_id)
    )
    df = spark.range(400_000).select(code.cast("string").alias("code"))
    assert_frequent_code_estimates(
        to_tuples(sketches.approx_frequent_codes(df)),
        Counter(code for (code,) in to_tuples(df)),
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.approx_yearly_quartiles,
        prices.approx_yearly_density,
        market.approx_distinct_counts,
        market.approx_frequent_codes,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
