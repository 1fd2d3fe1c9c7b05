"""Tests for the models' held-out accuracy, absence of look-ahead bias and invariants."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.models import (
    direction,
    factors,
    regimes,
    risk_clusters,
    sector_inference,
    volatility_forecast,
)
from barwright.operators.indicators import with_indicators, with_total_returns
from barwright.queries import inputs, learning
from barwright.sources.tables import create_sector_map
from tests.brute_force import area_under_roc, garch_path
from tests.building import make_bars, day, query_expected_df, make_packed_series
from tests.comparing import assert_same_rows

JULY = dt.date(2024, 7, 1)
OCTOBER = dt.date(2024, 10, 1)


def direction_of(bars, test_from, path):
    return direction.predict_direction(with_indicators(bars), test_from, str(path))


def volatility_of(bars, test_from, path):
    return volatility_forecast.forecast_volatility(
        with_total_returns(bars), test_from, str(path)
    )


@pytest.mark.parametrize("tables, slack", [("medium_dir", 0.05), ("large_dir", 0.02)])
def test_direction_auc_is_comparable_to_last_return_baseline(
    spark, request, tmp_path, tables, slack
):
    data_dir = request.getfixturevalue(tables)
    examples = query_expected_df(
        data_dir,
        """SELECT ticker, date, daily_return,
                  lead(close) OVER (PARTITION BY ticker ORDER BY date) > close AS went_up
           FROM gold
           QUALIFY went_up IS NOT NULL AND date >= '2024-10-01' AND rsi + z_score IS NOT NULL""",
    )
    result = direction_of(
        inputs.read_latest_bars(spark, data_dir), OCTOBER, tmp_path / "model"
    )
    scored = examples.merge(result.rows.toPandas(), on=["ticker", "date", "went_up"])
    assert len(scored) == len(examples) == result.rows.count()
    assert scored.up_probability.between(0, 1).all()
    auc = area_under_roc(scored.up_probability, scored.went_up)
    assert auc >= area_under_roc(scored.daily_return, scored.went_up) - slack
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("tables, limit", [("odd_dir", 1.2), ("large_dir", 1.0)])
def test_forecast_rmse_relative_to_naive_baseline_is_below_limit(
    spark, request, tmp_path, tables, limit
):
    data_dir = request.getfixturevalue(tables)
    examples = query_expected_df(
        data_dir,
        """SELECT *, lead(now, 21) OVER (PARTITION BY ticker ORDER BY date) AS later
           FROM (SELECT ticker, date, stddev_samp(r) OVER recent AS now FROM total_returns
                 WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING))
           QUALIFY now + later IS NOT NULL AND date >= '2024-07-01'""",
    )
    result = volatility_of(
        inputs.read_latest_bars(spark, data_dir), JULY, tmp_path / "model"
    )
    scored = examples.merge(result.rows.toPandas(), on=["ticker", "date"])
    assert len(scored) == len(examples) == result.rows.count()
    assert np.allclose(
        scored[["volatility_20", "future_volatility"]], scored[["now", "later"]]
    )
    forecasts = scored.forecast, scored.now
    rmses = [np.sqrt(np.mean((forecast - scored.later) ** 2)) for forecast in forecasts]
    assert (scored.forecast >= 0).all() and rmses[0] < limit * rmses[1]
    assert list(result.metrics.values()) == pytest.approx(rmses)


@pytest.mark.parametrize(
    "deviations", [[0.3] + [0.02] * 9, [0.25]], ids=["mixed", "all_wild"]
)
def test_forecast_beats_naive_baseline_with_high_volatility_tickers(
    spark, tmp_path, deviations
):
    log_returns = (
        np.random.default_rng(7).normal(size=(40, 600))
        * np.resize(deviations, 40)[:, None]
    )
    bars = make_bars(
        spark,
        **{f"T{n}": 100 * np.exp(row.cumsum()) for n, row in enumerate(log_returns)},
    )
    metrics = volatility_of(bars, day(450), tmp_path / "model").metrics
    assert metrics["model_rmse"] < 0.9 * metrics["unchanged_rmse"]


def test_forecast_falls_back_to_naive_baseline_when_validation_fails(spark, tmp_path):
    # Volatility is mean-reverting for a long period, then shifts permanently to a higher level.
    log_returns = np.random.default_rng(8).normal(size=(5, 900)) * np.repeat(
        [0.002, 0.05], [600, 300]
    )
    bars = make_bars(
        spark,
        **{f"T{n}": 100 * np.exp(row.cumsum()) for n, row in enumerate(log_returns)},
    )
    rows = volatility_of(bars, day(810), tmp_path / "model").rows.collect()
    assert rows and all(row.forecast == row.volatility_20 for row in rows)


@pytest.mark.parametrize(
    "model, output", [(direction_of, "up_probability"), (volatility_of, "forecast")]
)
def test_predictions_have_no_look_ahead_bias(spark, odd_dir, tmp_path, model, output):
    bars = inputs.read_latest_bars(spark, odd_dir)
    cutoff = dt.date(2024, 9, 1)
    shock = F.when(F.col("date") > cutoff, 1 + F.dayofmonth("date") / 50).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: F.col(name) * shock for name in ("close", "adj_close")}
    )
    original_predictions, perturbed_predictions = (
        model(df, JULY, tmp_path / name).rows.where(F.col("date") <= cutoff)
        for name, df in (("plain", bars), ("shaken", perturbed_bars))
    )
    assert not original_predictions.isEmpty()
    assert_same_rows(
        *(
            df.select("ticker", "date", output)
            for df in (original_predictions, perturbed_predictions)
        )
    )


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    bars = make_bars(spark, A=[100 + n * n % 13 for n in range(60)])
    rows = direction_of(bars, day(0), tmp_path / "direction").rows.collect()
    assert {row.up_probability for row in rows} == {0.5}
    rows = volatility_of(bars, day(0), tmp_path / "volatility").rows.collect()
    assert rows and all(row.forecast == row.volatility_20 for row in rows)


@pytest.mark.parametrize("still_bars, test_from", [(0, 24), (60, 50)])
def test_forecast_handles_single_example_or_constant_price_history(
    spark, tmp_path, still_bars, test_from
):
    bars = make_bars(
        spark, A=[100] * still_bars + [100 + n * n % 13 for n in range(60)]
    )
    rows = volatility_of(bars, day(test_from), tmp_path / "model").rows.collect()
    assert rows and all(0 <= row.forecast < 1 for row in rows)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_garch_fit_is_consistent_and_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    series = query_expected_df(
        data_dir,
        """SELECT ticker, list(r ORDER BY date) AS returns FROM total_returns
           WHERE r IS NOT NULL GROUP BY ticker HAVING count(*) >= 100 AND avg(r * r) > 0""",
    )
    returns_by_ticker = dict(zip(series.ticker, series.returns))
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = learning.garch_volatility_fit(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(returns_by_ticker)
    for fit in fits:
        ticker_returns = returns_by_ticker[fit.ticker]
        assert fit.return_count == len(ticker_returns)
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta < 1
        assert fit[-2:] == pytest.approx(
            garch_path(ticker_returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.loss <= garch_path(ticker_returns, *grid)[0].min() + 1e-9


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_risk_clusters_are_converged_ordered_and_persisted(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    features = list(risk_clusters.FEATURES)
    expected = query_expected_df(
        data_dir,
        """SELECT ticker, avg(r) AS mean_return, stddev_samp(r) AS volatility,
                  avg(ln(1 + greatest(volume, 0))) AS log_volume
           FROM total_returns GROUP BY ticker HAVING count(r) >= 60""",
    ).sort_values("ticker")
    path = str(tmp_path / "groups")
    result = risk_clusters.cluster_tickers(
        inputs.load_total_returns(spark, data_dir), path
    )
    actual = result.rows.toPandas().sort_values("ticker")
    assert list(actual.ticker) == list(expected.ticker)
    assert np.allclose(actual[features], expected[features])

    centroids = actual.groupby("cluster_id")[features].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.volatility.is_monotonic_increasing
    )
    offsets = actual[features].to_numpy()[:, None] - centroids.to_numpy()
    nearest_cluster = (
        np.linalg.norm(offsets / actual[features].std().to_numpy(), axis=2).argmin(
            axis=1
        )
        + 1
    )
    assert (nearest_cluster == actual.cluster_id).mean() >= 0.98

    saved_model = spark.read.parquet(path).orderBy("cluster_id").toPandas()
    assert np.allclose(saved_model[features], centroids)
    assert np.allclose(saved_model.feature_deviations[0], actual[features].std())


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, tmp_path, kinds):
    closes = {
        f"T{n}": [100 + bar % 2 * (1 + n % kinds) for bar in range(70)]
        for n in range(6)
    }
    returns = with_total_returns(make_bars(spark, **closes))
    clusters_df = risk_clusters.cluster_tickers(
        returns, str(tmp_path / "groups")
    ).rows.orderBy("ticker")
    assert [row.cluster_id for row in clusters_df.collect()] == [
        1 + n % kinds for n in range(6)
    ]


def assert_leading_factors(result, returns):
    eligible_returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    matrix = (
        ((eligible_returns - eligible_returns.mean()) / eligible_returns.std())
        .fillna(0)
        .to_numpy()
    )
    rank = min(3, np.linalg.matrix_rank(matrix))
    top_eigenvalues = np.linalg.svd(matrix, compute_uv=False)[:rank] ** 2

    loadings_df = result.rows.toPandas().set_index("ticker")
    assert loadings_df.return_count.to_dict() == eligible_returns.count().to_dict()
    all_loadings = (
        loadings_df.loc[eligible_returns.columns]
        .drop(columns="return_count")
        .to_numpy(float)
    )
    loadings = all_loadings[:, :rank]
    explained_variance = ((matrix @ loadings) ** 2).sum(axis=0)
    assert np.isnan(all_loadings[:, rank:]).all()
    assert np.allclose(loadings.T @ loadings, np.eye(rank), atol=1e-8)
    assert (loadings.sum(axis=0) >= -1e-12).all() and (
        np.diff(explained_variance) <= 0
    ).all()
    assert (explained_variance.cumsum() >= 0.99 * top_eigenvalues.cumsum()).all()
    assert list(result.metrics.values()) == pytest.approx(
        explained_variance / (matrix**2).sum()
    )


@pytest.mark.parametrize("independent, copies", [(1, 1), (2, 3), (400, 1)])
def test_factor_loadings_handle_low_rank_and_pure_noise_returns(
    spark, independent, copies
):
    values = (
        np.random.default_rng(4).normal(size=(300, independent)).repeat(copies, axis=1)
    )
    returns = pd.DataFrame(values).add_prefix("T")
    assert_leading_factors(
        factors.factor_loadings(make_packed_series(spark, returns)), returns
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_sector_inference_beats_majority_class_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = sector_inference.infer_sectors(
        inputs.load_total_returns(spark, data_dir), inputs.sector_map(spark, data_dir)
    )
    predictions_df = result.rows.toPandas()
    labelled_df = predictions_df.dropna(subset="known_sector")
    accuracy = (labelled_df.known_sector == labelled_df.predicted_sector).mean()
    baseline_accuracy = labelled_df.known_sector.value_counts(normalize=True).max()
    assert accuracy >= baseline_accuracy + (1 - baseline_accuracy) / 4
    assert result.metrics["held_out_accuracy"] == pytest.approx(accuracy)
    assert set(predictions_df.predicted_sector) <= set(labelled_df.known_sector)


def predictions(returns, **sectors):
    sector_map = create_sector_map(returns.sparkSession, sectors)
    rows = sector_inference.infer_sectors(returns, sector_map).rows.collect()
    return {row.ticker: row.predicted_sector for row in rows}


def test_sector_prediction_has_no_label_leakage(spark, odd_dir):
    returns = inputs.load_total_returns(spark, odd_dir)
    for own_sector in ("Autos", "Unique"):
        assert (
            predictions(returns, BANK=own_sector, bank="Lenders", All="Autos")["BANK"]
            == "Lenders"
        )


def test_sector_inference_falls_back_to_other_tickers_without_overlapping_dates(spark):
    closes = [100 + n * n % 13 for n in range(140)]
    disjoint_dates = (F.col("ticker") == "A") == (F.col("date") < day(70))
    returns = with_total_returns(
        make_bars(spark, A=closes, B=closes).where(disjoint_dates)
    )
    assert predictions(returns, A="Fuels", B="") == {"A": None, "B": "Fuels"}
    assert predictions(returns, A="Fuels", B="Autos") == {"A": "Autos", "B": "Fuels"}


def test_short_history_tickers_are_used_for_training_but_not_scored(spark):
    target_closes, other_closes = 100 * np.exp(
        np.random.default_rng(9).normal(0, 0.01, (2, 101)).cumsum(axis=1)
    )
    returns = with_total_returns(
        make_bars(
            spark, NEW=target_closes, TWIN=target_closes[:56], OTHER=other_closes[:56]
        )
    )
    assert predictions(returns, TWIN="Autos", OTHER="Fuels") == {"NEW": "Autos"}


def test_detects_regimes_in_short_history_with_market_crash(spark):
    returns = np.random.default_rng(10).normal(size=(12, 29)) * np.repeat(
        [0.003, 0.08], [19, 10]
    )
    returns[:, 24] = -0.4
    closes = {f"T{n}": 100 * np.cumprod(1 + row) for n, row in enumerate(returns)}
    result = regimes.detect_regimes(with_total_returns(make_bars(spark, **closes)))
    rows = result.rows.orderBy("date").collect()
    assert [row.regime for row in rows] == ["CALM"] * 19 + ["TURBULENT"] * 10
    assert rows[24].mean_return == pytest.approx(-0.4) and result.converged


def test_fit_reports_non_convergence_at_iteration_limit(spark, monkeypatch, caplog):
    monkeypatch.setattr(factors, "MAX_PASSES", 1)
    noise = pd.DataFrame(np.random.default_rng(4).normal(size=(100, 80))).add_prefix(
        "T"
    )
    assert not factors.factor_loadings(make_packed_series(spark, noise)).converged
    assert "before it settled" in caplog.text


def test_detects_synthetic_turbulent_regimes(spark):
    is_turbulent = np.arange(400) // 50 % 3 == 1
    returns = np.random.default_rng(6).normal(size=(12, 400)) * np.where(
        is_turbulent, 0.03, 0.01
    )
    closes = {f"T{n}": 100 * np.cumprod(1 + row) for n, row in enumerate(returns)}
    result = regimes.detect_regimes(with_total_returns(make_bars(spark, **closes)))
    labels = np.array([row.regime for row in result.rows.orderBy("date").collect()])
    assert ((labels == "TURBULENT") == is_turbulent).mean() > 0.97
    assert result.metrics["turbulent_share"] == pytest.approx(
        (labels == "TURBULENT").mean()
    )


def test_regimes_are_persistent_and_agree_across_dataset_sizes(
    spark, medium_dir, large_dir
):
    medium_df, large_df = (
        learning.market_regime_detection(spark, data_dir)
        .toPandas()
        .set_index("date")
        .sort_index()
        for data_dir in (medium_dir, large_dir)
    )
    assert (medium_df.regime == large_df.regime.reindex(medium_df.index)).mean() > 0.9
    for df in (medium_df, large_df):
        mean_stress = df.groupby("regime").stress.mean()
        assert mean_stress.TURBULENT > 1.2 * mean_stress.CALM
        assert (df.regime != df.regime.shift()).mean() < 0.03


def test_constant_prices_are_labelled_calm_on_every_date(spark):
    regimes_df = regimes.detect_regimes(
        with_total_returns(make_bars(spark, A=[5] * 80))
    ).rows
    assert [row.regime for row in regimes_df.collect()] == ["CALM"] * 80
