"""Task count scales with input size so that task size stays bounded."""

import pytest

from barwright.operators import partitioning, portfolios, quality
from barwright.queries import inputs, technical
from barwright.sources.folders import get_input_bytes
from tests.building import make_bars, make_packed_series, get_executed_plan


def test_task_count_scales_with_watchlists_and_split_lists_aggregate_correctly(
    spark, monkeypatch
):
    monkeypatch.setattr(portfolios, "MEMBERS_PER_PART", 2)
    monkeypatch.setattr(portfolios, "PARTS_PER_TASK", 1)
    num_watchlists = spark.sparkContext.defaultParallelism
    series = make_packed_series(
        spark, {"A": [0.1, 0.2], "B": [0.2, None], "C": [0.6, -0.4]}
    )
    rows = [(list_id, ["A", "B", "C", "A"]) for list_id in range(num_watchlists)]
    watchlists_df = spark.createDataFrame(rows, "list_id long, tickers array<string>")
    result_df = portfolios.watchlist_performance(series, watchlists_df)
    assert f", {2 * num_watchlists}), REPARTITION_BY_NUM" in get_executed_plan(
        result_df
    )
    metrics = result_df.select(
        "members", "return_days", "total_return", "worst_return"
    ).collect()
    assert [tuple(row) for row in metrics] == [
        pytest.approx((3, 2, 0.17, -0.1))
    ] * num_watchlists


@pytest.mark.parametrize("partitions", ["2", "2000"])
def test_task_count_scales_with_bar_input_size(
    spark, odd_dir, configured, monkeypatch, partitions
):
    min_tasks = 3 * spark.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(inputs.read_latest_bars(spark, odd_dir))
    monkeypatch.setattr(partitioning, "TASK_BYTES", input_bytes // min_tasks)
    with configured({"spark.sql.shuffle.partitions": partitions}):
        assert (
            technical.yearly_highs_and_lows(spark, odd_dir).rdd.getNumPartitions()
            >= min_tasks
        )


def test_find_stale_runs_filters_single_bar_runs_before_aggregation(spark):
    bars_df = make_bars(spark, A=[1, 1, 2, 3, 4, 4, 4, 5, 6, 6])
    assert (
        "Filter"
        in get_executed_plan(quality.find_stale_runs(bars_df)).split("HashAggregate")[
            -1
        ]
    )
    for min_bars, expected_lengths in (
        (1, [2, 1, 1, 3, 1, 2]),
        (2, [2, 3, 2]),
        (3, [3]),
    ):
        runs = quality.find_stale_runs(bars_df, min_bars).orderBy("run_start").collect()
        assert [run.bar_count for run in runs] == expected_lengths
