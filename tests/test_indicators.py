"""Test indicator edge cases on series small enough to verify by hand."""

import itertools
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.functions.windows import ticker_window, trailing_window
from barwright.operators import indicators, smoothing
from barwright.queries import inputs, technical
from barwright.schemas import GOLD
from tests.building import make_bars, day, query_expected_df, collect_in_date_order
from tests.comparing import assert_same_rows


def test_sma_spans_period_plus_one_bars_and_allows_partial_windows(spark):
    sma_df = indicators.with_moving_averages(make_bars(spark, A=[1, 2, 3, 4, 8]), [2])
    assert collect_in_date_order(sma_df, "sma_2") == [1, 1.5, 2, 3, 5]


@pytest.mark.parametrize("period", [65, 79, 80, 200])
def test_long_sma_matches_window_average_with_null_prices(spark, period):
    bars_df = make_bars(spark, A=[n * n % 101 / 7 for n in range(450)]).withColumn(
        "close", F.when(~F.col("date").between(day(100), day(190)), F.col("close"))
    )
    window_avg = F.avg("close").over(trailing_window(ticker_window(), period))
    expected_df = bars_df.withColumn(f"sma_{period}", window_avg)
    assert_same_rows(indicators.with_moving_averages(bars_df, [period]), expected_df)


def test_rejects_non_positive_period(spark):
    with pytest.raises(ValueError, match="at least 1"):
        indicators.with_rsi(make_bars(spark, A=[1]), 0)


def test_indicator_output_matches_gold_schema(spark):
    silver_df = make_bars(spark, A=[1]).withColumn("sector", F.lit("S"))
    assert (
        indicators.with_indicators(silver_df).schema.simpleString()
        == GOLD.simpleString()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_null(spark, configured, ansi):
    with configured({"spark.sql.ansi.enabled": ansi}):
        gold_df = indicators.with_indicators(make_bars(spark, A=[4, 0, -0.25]))
        assert collect_in_date_order(gold_df, "daily_return") == [None, -1, None]
        assert collect_in_date_order(gold_df, "daily_range") == [0.5, None, -8]
        assert collect_in_date_order(gold_df, "price_change")[2] is None


def test_price_change_is_close_to_close_in_rsi_but_open_to_close_in_gold(spark):
    bars_df = make_bars(spark, A=[0.75, 1.75])
    assert collect_in_date_order(indicators.with_rsi(bars_df), "price_change") == [
        None,
        1,
    ]
    assert collect_in_date_order(
        indicators.with_indicators(bars_df), "price_change"
    ) == [-0.25, -0.125]


def test_rsi_is_null_without_losses_and_zero_without_gains(spark):
    rsi_df = indicators.with_rsi(
        make_bars(spark, DOWN=[3, 2, 1], MIXED=[4, 7, 6], UP=[1, 2, 3])
    )
    assert collect_in_date_order(rsi_df, "rsi") == [
        None,
        0,
        0,
        None,
        None,
        75,
        None,
        None,
        None,
    ]


def test_volatility_requires_two_returns_and_is_exactly_zero_for_constant_returns(
    spark,
):
    returns_df = indicators.with_returns(make_bars(spark, A=[1000, 1100, 1210, 1331]))
    assert collect_in_date_order(
        indicators.with_volatility(returns_df), "volatility_20"
    ) == [None, None, 0, 0]
    assert set(
        collect_in_date_order(indicators.with_anomaly_flags(returns_df), "anomaly_flag")
    ) == {"NORMAL"}


@pytest.mark.parametrize(
    "closes, flag",
    [([9] * 5 + [18], "NORMAL"), ([9] * 6 + [18], "SPIKE"), ([9] * 6 + [1], "CRASH")],
)
def test_anomaly_requires_six_returns_because_window_includes_current_row(
    spark, closes, flag
):
    gold_df = indicators.with_indicators(make_bars(spark, A=closes))
    assert collect_in_date_order(gold_df, "anomaly_flag")[-1] == flag


def test_chained_operators_match_with_indicators(spark, odd_dir):
    bars_df = inputs.read_latest_bars(spark, odd_dir)
    chained_df = (
        bars_df.transform(indicators.with_returns)
        .transform(indicators.with_moving_averages)
        .transform(indicators.with_rsi)
        .transform(indicators.with_volatility)
        .transform(indicators.with_price_features)
        .transform(indicators.with_anomaly_flags)
    )
    assert_same_rows(chained_df, indicators.with_indicators(bars_df))


def test_last_bar_indicators_match_full_history_computation(spark, odd_dir):
    bars_df = inputs.read_latest_bars(spark, odd_dir)
    gold_df = indicators.with_indicators(bars_df)
    expected_df = gold_df.join(
        bars_df.groupBy("ticker").agg(F.max("date").alias("date")), ["ticker", "date"]
    )
    assert_same_rows(indicators.last_bar_indicators(bars_df), expected_df)


def closes_per_ticker(data_dir):
    bars_pdf = query_expected_df(data_dir, "SELECT * FROM bars").sort_values("date")
    return [list(history.close) for _, history in bars_pdf.groupby("ticker")]


def test_macd_matches_recursive_formula(spark, odd_dir):
    def compute_ema(values, period):
        return list(
            itertools.accumulate(
                values, lambda acc, x: acc + (x - acc) * 2 / (period + 1)
            )
        )

    expected = []
    for closes in closes_per_ticker(odd_dir):
        fast_ema, slow_ema = compute_ema(closes, 12), compute_ema(closes, 26)
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        expected += zip(closes, fast_ema, slow_ema, macd, compute_ema(macd, 9))
    rows = technical.ema_macd(spark, odd_dir).orderBy("ticker", "date").collect()
    assert [row[2:] for row in rows] == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_wilder_rsi_matches_recursive_formula(spark, odd_dir):
    def apply_wilder_smoothing(values):
        if len(values) < 14:
            return []
        seed = statistics.fmean(values[:14])
        return itertools.accumulate(
            values[14:], lambda acc, x: (13 * acc + x) / 14, initial=seed
        )

    expected = []
    for closes in closes_per_ticker(odd_dir):
        changes = [
            current - previous for previous, current in itertools.pairwise(closes)
        ]
        gains, losses = (
            apply_wilder_smoothing([max(sign * c, 0) for c in changes])
            for sign in (1, -1)
        )
        expected += [(None, None, None)] * min(14, len(closes))
        expected += [
            (gain, loss, 100 * gain / (gain + loss) if gain + loss else None)
            for gain, loss in zip(gains, losses)
        ]
    rows = technical.wilder_rsi(spark, odd_dir).orderBy("ticker", "date").collect()
    assert [row.rsi is None for row in rows] == [rsi is None for _, _, rsi in expected]
    actual = np.array([row[2:] for row in rows], float)
    np.testing.assert_allclose(actual, np.array(expected, float), rtol=1e-10)


def test_wilder_rsi_is_100_for_strictly_increasing_prices(spark):
    rising_df = make_bars(spark, A=[1.1**n for n in range(40)])
    assert (
        collect_in_date_order(smoothing.compute_wilder_rsi(rising_df), "rsi")
        == [None] * 14 + [100] * 26
    )
