"""Indicators that use recursive smoothing over a ticker's full history.

Window functions cannot express recursion, so smoothing runs in pandas per ticker. Each group holds
one ticker's daily closes, so its size is bounded by the number of calendar days.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.indicators import RSI_PERIOD
from barwright.schemas import DOUBLE, fields


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""

    def compute_macd_series(close: pd.Series) -> list[pd.Series]:
        fast_ema, slow_ema = (
            close.ewm(span=span, adjust=False).mean() for span in (fast, slow)
        )
        macd = fast_ema - slow_ema
        return [fast_ema, slow_ema, macd, macd.ewm(span=signal, adjust=False).mean()]

    return _apply_smoothing_per_ticker(
        bars, compute_macd_series, [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]
    )


def compute_wilder_rsi(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute Wilder's RSI, which is null until a ticker has ``period`` price changes."""

    def apply_wilder_smoothing(values: np.ndarray) -> pd.Series:
        seeded = np.full(len(values) + 1, np.nan)
        if len(values) >= period:
            seeded[period] = values[:period].mean()
            seeded[period + 1 :] = values[period:]
        return pd.Series(seeded).ewm(alpha=1 / period, adjust=False).mean()

    def compute_avg_gain_loss(close: pd.Series) -> list[pd.Series]:
        delta = np.diff(close.to_numpy())
        return [
            apply_wilder_smoothing(np.where(x > 0, x, 0.0)) for x in (delta, -delta)
        ]

    averages = _apply_smoothing_per_ticker(
        bars, compute_avg_gain_loss, ["avg_gain", "avg_loss"]
    ).drop("close")
    gain_ratio = F.try_divide("avg_gain", F.col("avg_gain") + F.col("avg_loss"))
    return averages.withColumn("rsi", 100 * gain_ratio)


def _apply_smoothing_per_ticker(
    bars: DataFrame,
    smooth_fn: Callable[[pd.Series], list[pd.Series]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``smooth_fn`` to each ticker's closes and append the results; NaN becomes null."""

    def smooth_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        for name, values in zip(
            output_cols, smooth_fn(pd.Series(table["close"].to_numpy()))
        ):
            table = table.append_column(
                name, pa.array(values.to_numpy(), from_pandas=True)
            )
        return table

    closes = bars.select("ticker", "date", "close")
    schema = fields(closes.schema, **dict.fromkeys(output_cols, DOUBLE))
    return closes.groupBy("ticker").applyInArrow(smooth_group, schema)
