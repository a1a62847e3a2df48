"""Test risk metrics and correlated peers against DuckDB, using synthetic series with gaps, ties and constant closes."""

import datetime
import math
import random

import pytest

from quotelab.operators import returns
from quotelab.queries import market
from quotelab.queries.catalog import get_sql_statements
from tests import awkward_tables
from tests.helpers import assert_same_rows, make_df, make_quote, run_sql, settings


@pytest.fixture(scope="module")
def series_dir(tmp_path_factory):
    rng = random.Random(11)
    days = [
        str(datetime.date(2020, 11, 20) + datetime.timedelta(days=n)) for n in range(90)
    ]
    market_factor = [rng.gauss(0, 0.05) for _ in days]
    closes = {
        f"C{n:02}": [
            math.exp(rng.gauss(level * (n % 5 - 2), 0.03)) for level in market_factor
        ]
        for n in range(20)
    }
    closes |= {
        code: [close * scale for close in closes["C00"]]
        for scale, code in enumerate("abcdeé😀", 2)
    }
    closes |= {
        "flat": [4.2] * len(days),
        "steady": [1.01**n for n in range(len(days))],
        "short": closes["C01"][:20],
    }
    quotes = [
        make_quote(day, code, cloture=close)
        for code, series in closes.items()
        for day, close in zip(days, series)
        if not code.startswith("C1") or rng.random() < 0.7
    ]
    return awkward_tables.write(
        tmp_path_factory.mktemp("series"), {"daily_quotes": quotes}
    )


def test_yearly_risk_matches_sql(spark, series_dir):
    expected = run_sql(get_sql_statements()["yearly_security_risk"], series_dir)
    assert_same_rows(market.yearly_security_risk(spark, series_dir), expected)


@pytest.mark.parametrize("block_codes", [2, 9, 512])
def test_peers_are_independent_of_block_size(
    spark, series_dir, monkeypatch, block_codes
):
    monkeypatch.setattr(returns, "BLOCK_CODES", block_codes)
    expected = run_sql(get_sql_statements()["correlated_securities"], series_dir)
    assert len(expected) == 27 * returns.TOP_PEERS
    assert_same_rows(market.correlated_securities(spark, series_dir), expected)


def make_random_quotes(periods):
    """Generate quotes with random closes, using one security per sequence of day offsets."""
    rng = random.Random(5)
    return [
        make_quote(
            str(datetime.date(2020, 1, 1) + datetime.timedelta(days=day)),
            f"S{n:03}",
            cloture=rng.uniform(9, 11),
        )
        for n, period in enumerate(periods)
        for day in period
    ]


def get_shuffle_bytes(plan):
    shuffle_metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )
    return child_bytes + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_peer_search_shuffle_size_scales_linearly_with_security_count(
    spark, monkeypatch
):
    monkeypatch.setattr(returns, "BLOCK_CODES", 4)
    bytes_per_security = []
    for n_codes in (32, 128):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            peers_df = returns.correlated_securities(
                make_df(spark, make_random_quotes([range(60)] * n_codes))
            )
            assert len(peers_df.collect()) == n_codes * returns.TOP_PEERS
        bytes_per_security.append(
            get_shuffle_bytes(peers_df._jdf.queryExecution().executedPlan()) / n_codes
        )
    assert 0 < bytes_per_security[1] <= 1.25 * bytes_per_security[0]


@pytest.mark.parametrize("block_codes", [1, 3])
def test_peers_require_min_common_days_across_staggered_periods(
    spark, tmp_path, monkeypatch, block_codes
):
    monkeypatch.setattr(returns, "BLOCK_CODES", block_codes)
    period_with_gap = [*range(25), *range(95, 130)]
    periods = [
        range(50),
        range(29, 80),
        range(30, 90),
        range(60, 130),
        range(109, 130),
        range(140, 170),
        period_with_gap,
    ]
    data_dir = awkward_tables.write(
        tmp_path, {"daily_quotes": make_random_quotes(periods)}
    )
    expected = run_sql(get_sql_statements()["correlated_securities"], data_dir)
    assert min(expected["n_common"].to_pylist()) == returns.MIN_COMMON_DAYS
    assert_same_rows(market.correlated_securities(spark, data_dir), expected)
