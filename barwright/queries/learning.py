"""Queries that train models on the stored bars. Model metrics are logged."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwright.models.direction import predict_direction
from barwright.models.factors import factor_loadings
from barwright.models.garch import fit_garch
from barwright.models.outliers import detect_outlier_bars
from barwright.models.regimes import detect_regimes
from barwright.models.risk_clusters import cluster_tickers
from barwright.models.sector_inference import infer_sectors
from barwright.models.volatility_forecast import forecast_volatility
from barwright.operators.series import pack_returns
from barwright.queries import inputs
from barwright.sources.scratch import new_scratch_path


def next_day_direction_model(
    spark: SparkSession,
    data_dir: str,
    test_from: dt.date = dt.date(2024, 10, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each ticker's next close is higher, on the test set."""
    gold_df = inputs.load_indicators(spark, data_dir)
    model_path = model_path or new_scratch_path(spark, "direction-model")
    return predict_direction(gold_df, test_from, model_path).rows


def volatility_forecast_model(
    spark: SparkSession,
    data_dir: str,
    test_from: dt.date = dt.date(2024, 7, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each ticker's next-month volatility on the test set."""
    returns_df = inputs.load_total_returns(spark, data_dir)
    model_path = model_path or new_scratch_path(spark, "volatility-model")
    return forecast_volatility(returns_df, test_from, model_path).rows


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return fit_garch(pack_returns(inputs.load_total_returns(spark, data_dir)))


def ticker_risk_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Assign tickers to five clusters by return, volatility and liquidity."""
    returns_df = inputs.load_total_returns(spark, data_dir)
    return cluster_tickers(
        returns_df, model_path or new_scratch_path(spark, "risk-groups")
    ).rows


def return_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loadings on the three common factors that explain the most return variance."""
    return factor_loadings(
        pack_returns(inputs.load_total_returns(spark, data_dir))
    ).rows


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each ticker's sector from its returns and report it alongside the mapped sector."""
    returns_df = inputs.load_total_returns(spark, data_dir)
    return infer_sectors(returns_df, inputs.sector_map(spark, data_dir)).rows


def multivariate_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate outliers per sector using return, range and open-to-close change."""
    return detect_outlier_bars(inputs.compute_gold(spark, data_dir))


def market_regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each date with its market regime, calm or turbulent."""
    return detect_regimes(inputs.load_total_returns(spark, data_dir)).rows
