"""Test tiled and LSH-based correlations against a brute-force all-pairs reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barwright.operators import pair_search
from tests.brute_force import all_correlations, kruskal
from tests.building import make_packed_series
from tests.comparing import assert_same_rows
from tests.measuring import measured

SMALL_SIDE = 5


@pytest.fixture(scope="module")
def returns():
    """Build three ticker clusters with missing values, plus edge cases for one-pass formulas."""
    rng = np.random.default_rng(1)
    values = rng.normal(size=(150, 3)).repeat(7, axis=1) + 0.6 * rng.normal(
        size=(150, 21)
    )
    values[rng.random(values.shape) < 0.15] = np.nan
    returns_pdf = pd.DataFrame(values / 100).add_prefix("T")
    is_first_half = returns_pdf.index < 75
    return returns_pdf.assign(
        TWIN=returns_pdf.T0,
        DOUBLE=returns_pdf.T0 * 2,
        MIRROR=-returns_pdf.T0,
        CONSTANT=0.1,
        STILL=0.0,
        NOTHING=np.nan,
        EARLY=returns_pdf.T1.where(is_first_half),
        LATE=returns_pdf.T2.where(~is_first_half),
        CONSTANT_EARLY=returns_pdf.T3.where(~is_first_half, 0.3),
        OFFSET=1 + returns_pdf.T8 * 1e-4,
        OUTLIER=returns_pdf.T9.where(returns_pdf.index != 149, 1e12),
    )


def to_arrow_table(pairs):
    return pa.Table.from_pandas(pairs, preserve_index=False)


def rank_edges(pairs):
    edges = pairs[(pairs.common_days >= 60) & pairs.correlation.notna()]
    weighted_edges = edges.assign(weakness=-edges.correlation.round(6))
    return weighted_edges.sort_values(["weakness", "ticker_a", "ticker_b"]).drop(
        columns="weakness"
    )


def expected_spanning_forest(pairs):
    edges = rank_edges(pairs)
    edge_indices, _ = kruskal(list(zip(edges.ticker_a, edges.ticker_b)))
    return to_arrow_table(edges.iloc[edge_indices].drop(columns="common_days"))


def assert_min_recall(actual, expected, min_recall):
    actual = actual.toArrow()
    true_positives = expected.merge(
        actual.select(["ticker_a", "ticker_b"]).to_pandas().drop_duplicates()
    )
    assert_same_rows(actual, to_arrow_table(true_positives))
    assert len(actual) >= min_recall * len(expected) > 0


@pytest.mark.parametrize(
    "difficulty",
    ["half_overlap", "holes", "outlier_elsewhere", "shared_crash", 3, 4, 10],
)
def test_pair_search_meets_min_recall_on_edge_cases(spark, monkeypatch, difficulty):
    # Shrink the buckets to get the wider, more selective LSH bands used for 16x as many tickers.
    monkeypatch.setattr(
        pair_search, "TICKERS_PER_BUCKET", pair_search.TICKERS_PER_BUCKET / 16
    )
    rng = np.random.default_rng(2)
    returns_a, noise = rng.normal(0, 0.01, (2, 600, 500))
    returns_b = 0.8 * returns_a + 0.6 * noise
    if difficulty == "half_overlap":
        returns_a[:200], returns_b[400:] = np.nan, np.nan
    elif difficulty == "holes":
        returns_a[rng.random(returns_a.shape) < 0.3] = returns_b[
            rng.random(returns_a.shape) < 0.3
        ] = np.nan
    elif isinstance(difficulty, int):
        # Simulate a crisis before B was listed by scaling A's volatility by `difficulty`.
        returns_a[:200] *= difficulty
        returns_a[450:] = returns_b[450:] = returns_b[:200] = np.nan
    elif difficulty == "outlier_elsewhere":
        np.fill_diagonal(returns_a, -0.9)
        np.fill_diagonal(returns_b, np.nan)
    else:
        returns_b = noise
        np.fill_diagonal(returns_a, -0.9)
        np.fill_diagonal(returns_b, -0.9)
    returns_pdf = (
        pd.DataFrame(returns_a)
        .add_prefix("A")
        .join(pd.DataFrame(returns_b).add_prefix("B"))
    )
    known_pairs = pd.concat(
        all_correlations(returns_pdf[[f"A{n}", f"B{n}"]]) for n in range(500)
    )
    actual_df = pair_search.find_correlated_pairs(
        make_packed_series(spark, returns_pdf), side=32
    )
    assert_min_recall(actual_df, known_pairs[known_pairs.correlation >= 0.7], 0.8)


def test_candidate_pair_fraction_decreases_with_ticker_count():
    def estimate_candidate_fraction(num_tickers):
        num_bands, band_width = pair_search.plan_bands(
            num_tickers, 0.5, 0.03, seed=0
        ).shape
        return num_bands / 2**band_width

    assert (
        estimate_candidate_fraction(10**7)
        < estimate_candidate_fraction(10**5) / 4
        < estimate_candidate_fraction(10**3) / 16
    )


def make_correlated_series(spark, num_tickers, factor_loading=0.0):
    rng = np.random.default_rng(4)
    values = factor_loading * rng.normal(size=(200, 1)) + rng.normal(
        size=(200, num_tickers)
    )
    return (
        make_packed_series(spark, pd.DataFrame(values).add_prefix("T")),
        values.nbytes,
    )


def test_pair_search_avoids_shuffling_one_row_per_band(spark):
    series_df, _ = make_correlated_series(spark, 200)
    with measured(spark) as metrics:
        assert pair_search.find_correlated_pairs(series_df).collect() == []
    assert metrics["shuffleWriteRecords"] < 25 * 200
