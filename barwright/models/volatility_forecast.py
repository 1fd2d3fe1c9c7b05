"""Forecast next month's volatility from recent and long-run return magnitudes.

Fits a single-pass regression on several lookback periods, following Corsi, "A simple approximate
long-memory model of realized volatility" (2009). Features and label are normalised by the ticker's
baseline volatility, so one model fits both low- and high-volatility tickers. The label is
log-transformed so that a bad price cannot dominate the fit.
"""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import robust_scale
from barwright.functions.windows import ticker_window, expanding_window, trailing_window
from barwright.models.result import ModelResult, log_and_build_result
from barwright.operators.indicators import TREND_PERIOD, with_volatility
from barwright.sources.scratch import materialise

# Offset in bars to the first volatility window that does not overlap the current one.
HORIZON = TREND_PERIOD + 1
INPUTS = ("week_move", "month_move", "usual_volatility")

# Length of the validation period immediately before the test period.
VALIDATION_SPAN = dt.timedelta(days=183)


def with_forecast_inputs(returns: DataFrame) -> DataFrame:
    """Add the robust scale of returns over the last week and month, and of volatility to date."""
    window = ticker_window()
    input_cols = (
        robust_scale("daily_return", trailing_window(window, 5)),
        robust_scale("daily_return", trailing_window(window, TREND_PERIOD)),
        robust_scale("volatility_20", expanding_window(window)),
    )
    return with_volatility(returns).withColumns(dict(zip(INPUTS, input_cols)))


def forecast_volatility(
    returns: DataFrame, test_start: dt.date, model_path: str
) -> ModelResult:
    """Train on labels known before ``test_start``, save the model, and score the test period.

    ``model_path`` must not already exist. If there is no training data, or a validation fit does
    worse than the naive forecast (unchanged volatility) over ``VALIDATION_SPAN``, no model is saved
    and the naive forecast is used.
    """
    window = ticker_window()
    labelled = with_forecast_inputs(returns).select(
        "ticker",
        "date",
        *INPUTS,
        "volatility_20",
        F.lead("volatility_20", HORIZON).over(window).alias("future_volatility"),
        F.lead("date", HORIZON).over(window).alias("future_date"),
    )
    examples = materialise(labelled.dropna(), "volatility")
    train = examples.filter(F.col("future_date") < test_start)
    test = examples.filter(F.col("date") >= test_start)

    model = (
        _fit(train) if _passes_validation(train, test_start - VALIDATION_SPAN) else None
    )
    if model is None:
        scored = test.withColumn("forecast", F.col("volatility_20"))
    else:
        model.save(model_path)
        scored = score_volatility(test, model_path)
    return log_and_build_result(
        "volatility forecast",
        scored.select(
            "ticker", "date", "volatility_20", "future_volatility", "forecast"
        ),
        **_compute_error_metrics(scored),
    )


def score_volatility(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``forecast`` from the saved model to the complete rows of ``with_forecast_inputs``."""
    return _score(
        df.dropna(subset=list(INPUTS)), LinearRegressionModel.load(model_path)
    )


def _level() -> Column:
    return (F.col("month_move") + F.col("usual_volatility")) / 2


def _build_features() -> Column:
    ratios = [F.zeroifnull(F.try_divide(name, _level())) for name in INPUTS]
    return array_to_vector(F.array(*map(F.log1p, ratios)))


def _fit(examples: DataFrame) -> LinearRegressionModel | None:
    label = F.log1p(F.try_divide("future_volatility", _level()))
    train = examples.filter(_level() > 0).select(
        _build_features().alias("features"), label.alias("label")
    )
    return (
        None
        if train.isEmpty()
        else LinearRegression(solver="normal", regParam=1e-4).fit(train)
    )


def _score(df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    forecast = _level() * F.greatest(F.expm1("prediction"), F.lit(0.0))
    scored = model.transform(df.withColumn("features", _build_features()))
    return scored.select(*df.columns, forecast.alias("forecast"))


def _passes_validation(examples: DataFrame, validation_start: dt.date) -> bool:
    """Return False only if the model's validation RMSE is worse than the naive forecast's."""
    model = _fit(examples.filter(F.col("future_date") < validation_start))
    if model is None:
        return True
    model_rmse, naive_rmse = _compute_error_metrics(
        _score(examples.filter(F.col("date") >= validation_start), model)
    ).values()
    return model_rmse is None or model_rmse <= naive_rmse


def _compute_error_metrics(scored: DataFrame) -> dict[str, float | None]:
    rmse_cols = [
        F.sqrt(F.avg((F.col(forecast_col) - F.col("future_volatility")) ** 2)).alias(
            name
        )
        for name, forecast_col in (
            ("model_rmse", "forecast"),
            ("unchanged_rmse", "volatility_20"),
        )
    ]
    return scored.agg(*rmse_cols).first().asDict()
