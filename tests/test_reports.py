"""Tests for the dashboard, summary tables, previews and approximate aggregates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.plans import reporting
from barwright.queries import inputs, performance, reports
from barwright.queries.catalog import get_reference_sql
from barwright.reports import dashboard, summaries
from barwright.schemas import GOLD
from barwright.sources.layer import LayerNotFoundError
from tests.building import day, query_expected_df, make_df
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return inputs.prepare_scratch_gold(spark, odd_dir)


def make_gold(spark, **columns_per_ticker):
    rows = [
        {"ticker": t, "date": day(1), **row} for t, row in columns_per_ticker.items()
    ]
    return make_df(spark, rows, GOLD)


def tickers(report):
    return [row.ticker for row in report.orderBy("position").collect()]


def test_thresholds_apply_to_rounded_rsi(spark):
    gold = make_gold(
        spark, A={"rsi": 70.004}, C={"rsi": 70.014}, B={"rsi": 70.006}, D={"rsi": None}
    )
    assert tickers(dashboard.overbought(gold)) == ["B", "C"]
    assert tickers(dashboard.overbought(gold, above=60)) == ["B", "C", "A"]


def test_excludes_tickers_without_bar_on_latest_date(spark):
    gold = make_gold(spark, A={"rsi": 10.0, "date": day(0)}, B={"rsi": 20.0})
    assert tickers(dashboard.oversold(gold)) == ["B"]
    assert tickers(dashboard.oversold(gold, below=15)) == []
    assert tickers(dashboard.oversold(dashboard.filter_gold(gold, ticker="A"))) == ["A"]


def test_crashes_rank_last_unless_sorted_by_magnitude(spark):
    gold = make_gold(
        spark,
        A={"z_score": -4.0, "anomaly_flag": "CRASH"},
        B={"z_score": 2.5, "anomaly_flag": "SPIKE"},
        C={"z_score": 1.0, "anomaly_flag": "NORMAL"},
    )
    assert tickers(dashboard.extreme_moves(gold)) == ["B", "A"]
    assert tickers(dashboard.extreme_moves(gold, by_size=True)) == ["A", "B"]


def test_dashboard_filters_all_tables_except_filter_choices(spark, stored):
    result = reporting.refresh_dashboard(spark, stored, "FALL", "lenders", 5)
    assert result.notice is None
    assert result.tables["market_overview"].first().rows == 30
    assert tickers(result.tables["oversold_tickers"]) == ["FALL"]
    expected_choices = run_sql(stored.data_dir, get_reference_sql("filter_choices"))
    assert_same_rows(result.tables["filter_choices"], expected_choices)


def test_dashboard_returns_notice_when_filters_match_no_rows(spark, stored):
    result = reporting.refresh_dashboard(spark, stored, "FALL", "Autos")
    assert "no rows" in result.notice
    assert result.report_lines().isEmpty()


def test_dashboard_requires_gold_layer_and_valid_row_limit(spark, settings):
    with pytest.raises(LayerNotFoundError, match=settings.gold_path):
        reporting.refresh_dashboard(spark, settings)
    with pytest.raises(ValueError, match="5 to 50"):
        reporting.refresh_dashboard(spark, settings, rows=51)


def test_additional_summary_tables_match_reference_sql(spark, stored):
    tables = reporting.summarise_gold(spark, stored)
    for name in (
        "top_tickers_by_mean_return",
        "anomaly_flag_counts",
        "top_zscore_bars",
    ):
        assert_same_rows(
            tables[name], run_sql(stored.data_dir, get_reference_sql(name))
        )


@pytest.mark.parametrize(
    "preview", [reports.gold_row_preview, reports.gold_partition_preview]
)
def test_previews_return_distinct_subset_of_gold_rows(spark, odd_dir, preview):
    preview_table = preview(spark, odd_dir).toArrow().select(summaries.SUMMARY_COLUMNS)
    preview_df = spark.createDataFrame(preview_table)
    gold = inputs.compute_gold(spark, odd_dir).join(
        preview_df, ["ticker", "date"], "semi"
    )
    assert len(preview_table) >= 10
    assert_same_rows(preview_table, gold.select(*summaries.SUMMARY_COLUMNS))


@pytest.mark.parametrize("partitions, shown", [(1, 4), (6, 6)])
def test_partition_preview_never_reduces_partition_count(
    spark, odd_dir, partitions, shown
):
    preview = summaries.preview_partitions(
        inputs.compute_gold(spark, odd_dir).repartition(partitions)
    )
    partition_sizes = preview.groupBy("partition_id").agg(F.count("*"))
    assert dict(partition_sizes.collect()) == dict.fromkeys(range(shown), 8)


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_approx_distinct_ticker_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_df = query_expected_df(
        data_dir,
        """SELECT period, anomaly_flag, count(*) AS records, count(DISTINCT ticker) AS tickers
           FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
                 FROM gold WHERE anomaly_flag <> 'NORMAL')
           GROUP BY ALL""",
    )
    approx_df = reports.approx_anomalous_tickers(spark, data_dir).toPandas()
    joined_df = exact_df.merge(approx_df, on=["period", "anomaly_flag", "records"])
    assert len(joined_df) == len(exact_df) == len(approx_df)
    assert (
        abs(joined_df.approx_tickers - joined_df.tickers)
        <= np.maximum(2, 0.05 * joined_df.tickers)
    ).all()


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_df = query_expected_df(
        data_dir,
        """SELECT sector, list(daily_return ORDER BY daily_return) AS returns
           FROM gold WHERE daily_return IS NOT NULL GROUP BY sector""",
    )
    returns_by_sector = dict(zip(exact_df.sector, exact_df.returns))
    rows = performance.approx_return_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(returns_by_sector)
    for sector, percentile, count, estimate in rows:
        ranks = np.flatnonzero(returns_by_sector[sector] == estimate) + 1
        assert count == len(returns_by_sector[sector])
        assert abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1
