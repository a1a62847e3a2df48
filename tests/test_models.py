"""Test iterative algorithms and fitted models against brute-force references or held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quotelab.models import (
    close_estimates,
    column_guesses,
    price_level,
    price_tiers,
    segments,
)
from quotelab.operators import securities
from quotelab.operators.frequencies import count_values
from quotelab.operators.trimming import trim_outliers_iteratively
from quotelab.queries import inputs, market, modelling, prices
from quotelab.schema import QUOTE_COLUMNS
from tests.helpers import assert_same_rows, make_df, load, make_quote, to_tuples


def is_valid_price(price):
    return price is not None and 0 < price < math.inf


@pytest.fixture
def quotes(data_dir):
    rows = load(data_dir, "daily_quotes")
    return [
        row | {name: (row[name] or "").strip() for name in ("code", "valeur")}
        for row in rows
    ]


@pytest.fixture
def priced(quotes):
    return [row for row in quotes if is_valid_price(row["cloture"])]


def reference_outlier_trimming(quotes):
    valid_rows = [
        row for row in quotes if row["seance"] and is_valid_price(row["cloture"])
    ]
    for year in {row["seance"].year for row in valid_rows}:
        inliers = closes = np.array(
            [row["cloture"] for row in valid_rows if row["seance"].year == year]
        )
        n_iterations = 0
        while True:
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            in_bounds = (inliers >= q1 - 1.5 * (q3 - q1) - 1e-9) & (
                inliers <= q3 + 1.5 * (q3 - q1) + 1e-9
            )
            if in_bounds.all():
                break
            inliers = inliers[in_bounds]
            n_iterations = n_iterations + 1
        yield year, n_iterations, len(inliers), len(closes) - len(inliers), *map(
            float, (inliers.mean(), inliers.min(), inliers.max())
        )


def test_trimming_matches_brute_force(spark, data_dir, quotes):
    assert_same_rows(
        prices.trim_outliers_until_stable(spark, data_dir),
        reference_outlier_trimming(quotes),
    )


def test_trimming_of_large_groups_matches_brute_force(spark, awkward_dir, tiny_limits):
    expected = reference_outlier_trimming(load(awkward_dir, "daily_quotes"))
    assert_same_rows(prices.trim_outliers_until_stable(spark, awkward_dir), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_trimming_iteratively_removes_outliers_from_both_tails(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("tiny_limits")
    closes = [1, 2, 2, 80, 90, 99, 100, 100, 100, 101, 102, 103, 120, 900]
    rows = [make_quote(cloture=float(close)) for close in closes]
    [(_, *expected)] = reference_outlier_trimming(rows)
    assert expected[0] > 1
    assert_same_rows(
        trim_outliers_iteratively(count_values(make_df(spark, rows), "cloture")),
        [expected],
    )


def reference_companies(quotes):
    companies = []
    for code, name in {(row["code"], row["valeur"]) for row in quotes if row["code"]}:
        codes, names = {code}, {name} - {""}
        for company in [
            company for company in companies if code in company[0] or name in company[1]
        ]:
            companies.remove(company)
            codes, names = codes | company[0], names | company[1]
        companies.append((codes, names))
    return [
        (code, min(codes), len(codes), len(names))
        for codes, names in companies
        for code in codes
    ]


def test_linking_matches_brute_force(spark, data_dir, quotes):
    assert_same_rows(
        market.link_security_identities(spark, data_dir), reference_companies(quotes)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_linking_handles_long_chain_and_skewed_name(spark, shuffled):
    codes = [f"{i:03d}" for i in range(200)]
    if shuffled:
        random.Random(1).shuffle(codes)
    rows = [
        make_quote(code=code, valeur=f"NAME {i + offset}")
        for i, code in enumerate(codes)
        for offset in (0, 1)
    ]
    rows += [make_quote(code=f"X{i}", valeur="SHARED") for i in range(200)]
    assert_same_rows(
        securities.link_security_identities(make_df(spark, rows)),
        reference_companies(rows),
    )


def test_linking_without_broadcasts_matches_brute_force(spark, tiny_limits):
    rng = random.Random(2)
    rows = [
        make_quote(code=str(rng.randrange(30)), valeur=str(rng.randrange(30)))
        for _ in range(35)
    ]
    assert_same_rows(
        securities.link_security_identities(make_df(spark, rows)),
        reference_companies(rows),
    )


def test_price_level_matches_least_squares_over_all_rows(spark, data_dir, priced):
    rows = [
        (row["code"], row["seance"].year, row["cloture"])
        for row in priced
        if row["code"] and row["seance"]
    ]
    codes, years, closes = map(np.array, zip(*rows))
    distinct_years = sorted(set(years.tolist()))
    design_matrix = np.hstack(
        [years[:, None] == distinct_years[:-1], codes[:, None] == np.unique(codes)]
    ).astype(float)
    year_effects = [
        *np.linalg.lstsq(design_matrix, np.log(closes))[0][: len(distinct_years) - 1],
        0,
    ]
    expected = [
        (
            year,
            100 * math.exp(effect),
            int((years == year).sum()),
            len(set(codes[years == year])),
        )
        for year, effect in zip(distinct_years, year_effects)
    ]
    assert_same_rows(modelling.like_for_like_yearly_level(spark, data_dir), expected)


def test_disconnected_year_groups_have_separate_base_years(spark):
    closes = [
        ("A", 2001, 1),
        ("A", 2002, 2),
        ("B", 2002, 50),
        ("B", 2004, 200),
        ("C", 2003, 9),
        ("C", 2005, 3),
    ]
    rows = [
        make_quote(f"{year}-01-01", code, cloture=close)
        for code, year, close in [*closes, ("D", 1990, 7)]
    ]
    levels_df = price_level.like_for_like_yearly_level(make_df(spark, rows)).select(
        "annee", "price_level"
    )
    assert_same_rows(
        levels_df,
        [
            (2001, 12.5),
            (2002, 25.0),
            (2004, 100.0),
            (2003, 300.0),
            (2005, 100.0),
            (1990, 100.0),
        ],
    )


def test_close_estimates_are_comparable_to_midpoint_baseline_on_held_out_rows(
    spark, data_dir, quotes
):
    feature_cols = ("ouverture", "plus_bas", "plus_haut")
    valid_rows = [
        row
        for row in quotes
        if row["seance"] and all(is_valid_price(row[name]) for name in feature_cols)
    ]
    result = to_tuples(modelling.estimate_missing_closes(spark, data_dir))
    assert len(result) == sum(
        row["seance"].year >= 2022 or not is_valid_price(row["cloture"])
        for row in valid_rows
    )
    assert all(is_valid_price(row[-1]) for row in result)
    low, high, close, estimate = np.array(
        [row[3:] for row in result if row[5] is not None]
    ).T
    assert np.median(np.abs(estimate / close - 1)) <= 1.1 * np.median(
        np.abs((low + high) / 2 / close - 1)
    )


def test_held_out_closes_do_not_leak_into_estimates(spark, sample_dir):
    quotes_df = inputs.quotes(spark, sample_dir)
    altered_df = quotes_df.withColumn(
        "cloture", when(F.year("seance") < 2022, col("cloture")).otherwise(1.0)
    )
    estimate_dfs = [
        close_estimates.estimate_missing_closes(df, 2022).drop("cloture")
        for df in (quotes_df, altered_df)
    ]
    assert_same_rows(*estimate_dfs)
    untrained_df = close_estimates.estimate_missing_closes(quotes_df, 1900)
    assert untrained_df.filter(col("estimate") != col("ouverture")).isEmpty()


def test_clustering_converges_and_beats_price_band_baseline(spark, data_dir, priced):
    log_features = defaultdict(list)
    for row in filter(lambda row: row["code"], priced):
        log_features[row["code"]].append(
            (math.log(row["cloture"]), math.log1p(max(row["quantite_negociee"], 0)))
        )
    result = sorted(
        to_tuples(modelling.cluster_securities(spark, data_dir)),
        key=lambda row: (row[1], row[0]),
    )
    assert sorted(row[0] for row in result) == sorted(log_features)
    points, labels = np.array(
        [np.mean(log_features[row[0]], axis=0) for row in result]
    ), np.array([row[3] for row in result])
    assert np.array([row[1:3] for row in result]) == pytest.approx(np.exp(points))
    assert set(labels) == {1, 2, 3, 4, 5}

    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(1, 6)
        ]
    )
    assigned_distances = distances[labels - 1, range(len(points))]
    assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.95
    assert assigned_distances.sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 5)
    )


@pytest.mark.parametrize(
    "closes",
    [
        [3.3],
        [3.3] * 9,
        [1, 2, 2, 3],
        [1.1] * 30 + [2, 3, 4, 5],
        [1, 2, 3, 4] + [7.7] * 60,
    ],
)
def test_clustering_assigns_one_segment_per_distinct_point(spark, closes):
    rows = [
        make_quote(code=str(code), cloture=close)
        for code, close in enumerate(closes)
        for _ in range(code % 7 + 1)
    ]
    assignments = {
        (closes[int(row[0])], row[3])
        for row in to_tuples(segments.cluster_securities(make_df(spark, rows)))
    }
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(closes))
    )


def weighted_likelihoods(log_closes, weight, mean, std):
    return weight / std * np.exp(-(((log_closes[:, None] - mean) / std) ** 2) / 2)


def test_price_tiers_fit_as_well_as_ten_reference_em_iterations(
    spark, data_dir, priced
):
    log_closes = np.sort(np.log([row["cloture"] for row in priced]))
    reference_params = np.array(
        [
            (1 / 3, tertile.mean(), max(tertile.std(), 0.01))
            for tertile in np.array_split(log_closes, 3)
        ]
    ).T
    for _ in range(10):
        posteriors = weighted_likelihoods(log_closes, *reference_params)
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        reference_means = log_closes @ posteriors / posteriors.sum(axis=0)
        reference_stds = np.sqrt(
            (posteriors * (log_closes[:, None] - reference_means) ** 2).sum(axis=0)
            / posteriors.sum(axis=0)
        )
        reference_params = (
            posteriors.mean(axis=0),
            reference_means,
            np.maximum(reference_stds, 0.01),
        )

    tiers, weight, mean, std, n_closes = np.array(
        sorted(to_tuples(modelling.fit_close_mixture(spark, data_dir)))
    ).T
    assert (list(tiers), list(mean), set(n_closes)) == (
        [1, 2, 3],
        sorted(mean),
        {len(log_closes)},
    )
    assert weight.min() > 0 and std.min() >= 0.01
    assert (weight.sum(), weight @ mean) == pytest.approx((1, log_closes.mean()))
    fitted_loglik, reference_loglik = (
        np.log(weighted_likelihoods(log_closes, *params).sum(axis=1)).mean()
        for params in ((weight, mean, std), reference_params)
    )
    assert fitted_loglik >= reference_loglik - 0.002


@pytest.mark.parametrize(
    ("closes", "n_tiers"),
    [([1, 2, 2], 0), ([1, 2, 900], 3), ([5.00001, 5.00002, 5.00003], 3)],
)
def test_price_tiers_require_three_distinct_closes(spark, closes, n_tiers):
    tiers = to_tuples(
        price_tiers.fit_close_mixture(
            make_df(spark, [make_quote(cloture=close) for close in closes])
        )
    )
    assert len(tiers) == n_tiers and np.isfinite(tiers).all()


def test_suggests_correct_columns_for_unmapped_headers(spark, sample_dir):
    suggested = dict(
        to_tuples(
            modelling.guess_unmapped_columns(spark, sample_dir).select(
                "header", "suggested_target"
            )
        )
    )
    expected = {
        "clôture": "cloture",
        "plus bas": "plus_bas",
        "plus haut": "plus_haut",
        "quantité": "quantite_negociee",
    }
    expected |= {"ticker": "code", "séance": "seance", "note": None}
    assert len(suggested.keys() & expected.keys()) >= 5
    assert suggested == {
        header: expected.get(header, target) for header, target in suggested.items()
    }


def test_held_out_header_mappings_are_inferred_from_cell_values(spark, sample_dir):
    held_out = {
        "company": "valeur",
        "symbol": "code",
        "high": "plus_haut",
        "low": "plus_bas",
        "amount": "capitaux",
    }
    held_out |= {"date": "seance", "volume": "quantite_negociee"}
    features_df = column_guesses.count_cell_types(
        inputs.load_archive(spark, sample_dir)
    ).withColumns(
        {
            "target": when(~col("header").isin(*held_out), col("target")),
            "open_targets": lit(" ".join(QUOTE_COLUMNS)),
        }
    )
    suggested = {
        row.header: row.suggested_target
        for row in column_guesses.suggest_column_mappings(features_df).collect()
    }
    assert {header: suggested[header] for header in held_out} == held_out


@pytest.mark.parametrize(
    "query",
    [
        prices.trim_outliers_until_stable,
        market.link_security_identities,
        modelling.like_for_like_yearly_level,
        modelling.estimate_missing_closes,
        modelling.cluster_securities,
        modelling.fit_close_mixture,
        modelling.guess_unmapped_columns,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
