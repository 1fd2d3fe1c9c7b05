"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from barwright.plans import reporting
from barwright.plans.layers import gold_layer
from barwright.queries import inputs
from barwright.queries.catalog import get_all_queries
from barwright.reports import dashboard
from barwright.sources import scratch
from tests.building import get_executed_plan

QUERIES = get_all_queries()

# These queries need only two shuffles: one to deduplicate bars and one to partition by ticker.
TWO_SHUFFLE_QUERIES = [
    "adjusted_close_indicators",
    "bollinger_breakouts",
    "calendar_forward_fill",
    "ema_macd",
    "garch_volatility_fit",
    "max_drawdown",
    "missing_session_gaps",
    "monthly_returns_wide",
    "moving_averages",
    "period_bars",
    "rsi_signal_trades",
    "sma_crossovers",
    "ticker_risk_profile",
    "top_volatile_tickers",
    "yearly_highs_and_lows",
]


@pytest.mark.parametrize("name", TWO_SHUFFLE_QUERIES)
def test_per_ticker_operations_share_one_shuffle(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) == 2


def test_gold_sorts_once_and_uses_no_python_udfs(spark, small_dir):
    plan = get_executed_plan(inputs.compute_gold(spark, small_dir))
    assert plan.count("Sort [") == 1 and plan.count("Window [") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    map_side_plan = get_executed_plan(inputs.read_latest_bars(spark, small_dir)).split(
        "Exchange"
    )[-1]
    assert re.search(r"HashAggregate.*partial_max_by", map_side_plan)


def test_non_broadcast_sector_join_does_not_reshuffle_bars(
    spark, small_dir, configured
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(inputs.compute_gold(spark, small_dir))
    assert "Broadcast" not in plan and plan.count("Exchange ") == 3


def test_reports_prune_unused_indicators(spark, small_dir):
    plan = get_executed_plan(QUERIES["top_volatile_tickers"](spark, small_dir))
    assert (
        "stddev_samp" in plan and "avg_gain" not in plan and "max_by(open" not in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["sector_extreme_moves", "daily_insight_lists"])
def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_executed_plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name", ["tick_anomalies", "tick_running_vwap", "intraday_gold_indicators"]
)
def test_trade_windows_are_partitioned_by_slice(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert "_slice" in re.search(r"Exchange .*", plan)[0]


def test_dashboard_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    gold = gold_layer(spark, inputs.prepare_scratch_gold(spark, small_dir)).read()
    totals = dashboard.TickerTotals.of(dashboard.filter_gold(gold, sector="Lenders"))
    plan = get_executed_plan(totals.most_volatile())
    assert "EqualTo(sector,Lenders)" in plan
    assert (
        "struct<ticker:string,sector:string,daily_return:double,volatility_20:double>"
        in plan
    )


def test_dashboard_scans_gold_twice_and_latest_partition_once(
    spark, small_dir, monkeypatch
):
    settings = inputs.prepare_scratch_gold(spark, small_dir)
    scanned_partitions = []
    original_overwriter = scratch.overwriter

    def spy_overwriter(df):
        if files := [path for path in df.inputFiles() if settings.gold_path in path]:
            scanned_partitions.append(
                {re.search(r"year=\d+", path)[0] for path in files}
            )
        return original_overwriter(df)

    monkeypatch.setattr(scratch, "overwriter", spy_overwriter)
    reporting.refresh_dashboard(spark, settings)
    totals_partitions, latest_partitions, moves_partitions = scanned_partitions
    assert (
        totals_partitions
        == moves_partitions
        > latest_partitions
        == {max(totals_partitions)}
    )


def test_row_preview_pushes_down_ticker_filter(spark, small_dir, configured):
    with configured({"spark.sql.maxMetadataStringLength": "2000"}):
        assert "In(ticker" in get_executed_plan(
            QUERIES["gold_row_preview"](spark, small_dir)
        )
