"""Tests for building, resuming and incrementally updating the bronze, silver and gold layers."""

import dataclasses
import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barwright.config import Settings
from barwright.operators import refresh
from barwright.operators.indicators import LOOKBACK, with_indicators
from barwright.plans import layers, maintenance, sector_history
from barwright.queries import inputs
from barwright.queries.catalog import get_reference_sql
from barwright.schemas import BAR, BOOLEAN, GOLD, SILVER, TABLES, fields
from barwright.sources.layer import LayerNotFoundError
from barwright.sources.tables import read_table, table_path
from tests import odd_market
from tests.building import (
    make_bars,
    list_data_files,
    day,
    make_df,
    collect_in_date_order,
    get_rewritten_partitions,
)
from tests.comparing import assert_same_rows, read_raw_parquet, run_sql


def get_file_mtimes(*directories):
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in Path(directory).rglob("*")
    }


def assert_matches_reference_sql(query_name, actual, data_dir):
    assert_same_rows(actual, run_sql(data_dir, get_reference_sql(query_name)))


def make_out_of_order_batches(rows, id_column):
    """Split rows into three overlapping batches to simulate out-of-order and duplicate delivery."""
    sorted_rows = sorted(rows, key=lambda row: -row[id_column])
    return sorted_rows[1::2], sorted_rows[::2], sorted_rows[len(rows) // 2 :]


def test_build_layers_is_idempotent(spark, settings):
    for _ in range(2):
        assert layers.build_layers(spark, settings) == ["bronze", "silver", "gold"]
    gold = layers.gold_layer(spark, settings).read()
    assert_matches_reference_sql("layers_end_to_end", gold, settings.data_dir)
    assert layers.build_layers(spark, settings, resume=True) == []


def test_build_uses_tickers_and_sectors_from_settings(spark, settings):
    custom_settings = dataclasses.replace(
        settings, tickers=["BANK", "EDGE"], sectors={"EDGE": "Fuels"}
    )
    layers.build_layers(spark, custom_settings, stop_after="silver")
    ticker_sectors = (
        layers.read_silver(spark, custom_settings).select("ticker", "sector").distinct()
    )
    assert dict(ticker_sectors.collect()) == {"BANK": None, "EDGE": "Fuels"}


@pytest.mark.parametrize("broken", ["silver", "gold"])
def test_job_stops_on_failure_and_resumes_from_failed_layer(
    spark, settings, monkeypatch, broken
):
    # Simulate a failure after a partial write.
    def failing_builder(spark, settings):
        make_bars(spark, HALF=[1]).write.parquet(
            getattr(settings, f"{broken}_path") + "/year=2024"
        )
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setitem(layers.LAYER_BUILDERS, broken, failing_builder)
        layers.build_layers(spark, settings)
    with pytest.raises(LayerNotFoundError):
        layers.gold_layer(spark, settings).read()

    layer_names = list(layers.LAYER_BUILDERS)
    completed_paths = [
        getattr(settings, f"{name}_path")
        for name in layer_names[: layer_names.index(broken)]
    ]
    mtimes_before = get_file_mtimes(*completed_paths)
    assert (
        layers.build_layers(spark, settings, resume=True)
        == layer_names[layer_names.index(broken) :]
    )
    assert get_file_mtimes(*completed_paths) == mtimes_before
    gold = layers.gold_layer(spark, settings).read()
    assert_matches_reference_sql("layers_end_to_end", gold, settings.data_dir)


def test_resume_rebuilds_layers_from_earlier_run_or_different_date_range(
    spark, settings
):
    layers.build_layers(spark, settings)
    layers.build_layers(spark, settings, stop_after="bronze")
    assert layers.build_layers(spark, settings, resume=True) == ["silver", "gold"]

    short_range_settings = dataclasses.replace(
        settings, start_date=day(1), end_date=day(3)
    )
    assert layers.build_layers(spark, short_range_settings, resume=True) == [
        "bronze",
        "silver",
        "gold",
    ]
    assert set(
        collect_in_date_order(layers.read_silver(spark, short_range_settings), "date")
    ) == {day(1), day(2)}


def test_upserts_are_independent_of_batching_and_order(spark, settings):
    layers.build_silver(spark, settings, table_path(settings.data_dir, "daily_bars"))
    layers.build_gold(spark, settings)
    for batch in make_out_of_order_batches(
        odd_market.tables()["bar_updates"], "update_id"
    ):
        maintenance.update_layers(
            make_df(spark, batch, TABLES["bar_updates"]), settings
        )
        silver = read_raw_parquet(settings.silver_path, [*SILVER.names, "update_id"])
        gold = read_raw_parquet(settings.gold_path, GOLD.names)
        assert_same_rows(silver.select(SILVER.names), gold.select(SILVER.names))

    assert_matches_reference_sql("silver_upsert", silver, settings.data_dir)
    assert_matches_reference_sql("gold_incremental_refresh", gold, settings.data_dir)
    rebuilt_df = layers.build_gold(spark, settings)
    assert_matches_reference_sql(
        "gold_incremental_refresh", rebuilt_df, settings.data_dir
    )


def test_correction_rewrites_only_affected_partitions(spark, settings):
    monthly_settings = dataclasses.replace(settings, period="month", ticker_buckets=3)
    bars = make_bars(
        spark, **{f"T{n}": [100 + d % 7 for d in range(120)] for n in range(9)}
    )
    bars.withColumn("bar_id", F.lit(0).cast("long")).write.parquet(settings.bronze_path)
    layers.build_silver(spark, monthly_settings)
    layers.build_gold(spark, monthly_settings)
    silver_files = list_data_files(settings.silver_path)
    gold_files = list_data_files(settings.gold_path)

    correction = odd_market.make_bar(
        "T1", dt.date(2024, 2, 20), 7.0, update_id=1, withdrawn=False
    )
    maintenance.update_layers(
        make_df(spark, [correction], TABLES["bar_updates"]), monthly_settings
    )
    (partition,) = get_rewritten_partitions(settings.silver_path, silver_files)
    assert partition.startswith("month=202402/") and len(gold_files) == 12
    assert get_rewritten_partitions(settings.gold_path, gold_files) == {
        partition,
        partition.replace("202402", "202403"),
    }


def test_gold_contains_every_hourly_bar(spark, settings, tmp_path_factory):
    market_open = dt.datetime(2024, 1, 2, 9, 30, tzinfo=dt.UTC)
    timestamps = [market_open + dt.timedelta(hours=hours) for hours in (0, 1, 2, 24)]
    frames = [
        {
            "download_id": 1,
            "date": timestamp,
            "bars": [odd_market.make_bar("A", None, close)],
        }
        for timestamp, close in zip(timestamps, (100.0, 110.0, 99.0, 198.0))
    ]
    data_dir = odd_market.write_tables(
        tmp_path_factory.mktemp("in"), {"download_frames": frames}
    )
    hourly_settings = dataclasses.replace(settings, data_dir=data_dir, interval="1h")
    layers.build_layers(spark, hourly_settings)

    gold = (
        layers.gold_layer(spark, hourly_settings)
        .read()
        .toArrow()
        .sort_by("date")
        .to_pydict()
    )
    assert gold["date"] == timestamps
    assert gold["daily_return"] == pytest.approx([None, 0.1, -0.1, 1.0])
    with pytest.raises(ValueError, match="interval is 1h"):
        maintenance.update_layers(
            read_table(spark, data_dir, "bar_updates"), hourly_settings
        )


def test_refresh_recomputes_only_changed_bar_and_following_lookback_rows(spark):
    closes = [100 + n * n % 17 for n in range(90)]
    restated_df = make_df(spark, [odd_market.make_bar("A", day(40), 7.0)], BAR)
    change_df = restated_df.withColumn("withdrawn", F.lit(False))
    recomputed_df = refresh.recompute_affected_rows(
        change_df, make_bars(spark, A=closes, B=closes)
    )
    rebuilt_df = with_indicators(make_bars(spark, A=[*closes[:40], 7, *closes[41:]]))
    assert_same_rows(
        recomputed_df,
        rebuilt_df.filter(F.col("date").between(day(40), day(40 + LOOKBACK))),
    )


def test_required_spans_include_only_months_within_lookback_of_change(spark):
    bars = make_bars(spark, DAILY=[1] * 366, WEEKLY=[1] * 366, QUIET=[1] * 366).filter(
        "ticker <> 'WEEKLY' OR weekday(date) = 0"
    )
    changes = bars.filter("ticker <> 'QUIET' AND date = '2024-09-02'")
    spans = refresh.find_required_spans(changes, bars, F.trunc("date", "month"))
    months_by_ticker = spans.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.month("date")))
    )
    assert dict(months_by_ticker.collect()) == {
        "DAILY": [8, 9, 10],
        "WEEKLY": list(range(4, 13)),
    }


@pytest.mark.parametrize("period, length", [("month", 400), ("day", 60)])
def test_incremental_refresh_with_sparse_changes_matches_full_rebuild(
    spark, settings, period, length
):
    rng = random.Random(length)
    density = {"A": 1.0, "B": 0.5, "C": 0.05}

    def sample_bars(get_fraction):
        keys = [
            (t, day(n))
            for t in density
            for n in range(length)
            if rng.random() < get_fraction(t)
        ]
        return {key: odd_market.make_bar(*key, rng.uniform(90, 110)) for key in keys}

    def rebuild_gold():
        return with_indicators(make_df(spark, list(current_bars.values()), SILVER))

    current_bars = sample_bars(density.get)
    gold = layers.gold_layer(spark, dataclasses.replace(settings, period=period)).write(
        rebuild_gold()
    )
    for _ in range(2):
        changes = sample_bars(lambda _: 3 / length)
        for key, change in changes.items():
            current_bars[key], change["withdrawn"] = change, rng.random() < 0.4
            if change["withdrawn"]:
                del current_bars[key]
        schema = fields(SILVER, withdrawn=BOOLEAN)
        maintenance.apply_bar_changes(
            gold, make_df(spark, list(changes.values()), schema)
        )
    assert_same_rows(gold.read(), rebuild_gold())


def test_backfill_is_idempotent_and_overwrites_only_target_partitions(spark, settings):
    gold = layers.gold_layer(spark, dataclasses.replace(settings, period="month"))
    correct_df = inputs.compute_gold(spark, settings.data_dir).select(gold.schema.names)
    start_date = dt.date(2024, 2, 10)
    end_date = dt.date(2024, 3, 5)
    in_range = F.col("date").between(start_date, end_date)
    corrupted_df = correct_df.withColumn("rsi", F.lit(-1.0))
    gold.write(
        corrupted_df.union(
            correct_df.filter(in_range).withColumn("ticker", F.lit("GONE"))
        )
    )

    files_before = list_data_files(gold.path)
    bars = inputs.read_latest_bars(spark, settings.data_dir)
    sector_map = inputs.sector_map(spark, settings.data_dir)
    for _ in range(2):
        maintenance.backfill_gold(gold, bars, sector_map, start_date, end_date)
    rewritten_months = {
        partition.split("/")[0]
        for partition in get_rewritten_partitions(gold.path, files_before)
    }
    assert rewritten_months == {"month=202402", "month=202403"}
    assert_same_rows(
        gold.read(), correct_df.filter(in_range).union(corrupted_df.filter(~in_range))
    )


def test_sector_history_merge_is_independent_of_batching_and_order(
    spark, odd_dir, tmp_path
):
    history = sector_history.initialise_history(
        inputs.sector_map(spark, odd_dir), str(tmp_path / "h")
    )
    schema = read_table(spark, odd_dir, "sector_changes").schema
    for batch in make_out_of_order_batches(
        odd_market.tables()["sector_changes"], "change_id"
    ):
        sector_history.merge_sector_changes(history, make_df(spark, batch, schema))
    assert_matches_reference_sql(
        "sector_history_merge", sector_history.read_periods(history), odd_dir
    )


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"start_date": dt.date(2030, 1, 1)}, "before end_date"),
        ({"start_date": "2020-01-01"}, "must be dates"),
        ({"period": "week"}, "period must be"),
        ({"ticker_buckets": 0}, "at least one bucket"),
        ({"interval": "hourly"}, "interval must be"),
        ({"download_form": "column_groups"}, "need a download_path"),
        ({"download_path": "/out/bronze/new"}, "holds another"),
        ({"gold_path": "/out/silver/"}, "holds another"),
        ({"bronze_path": "/in"}, "holds another"),
    ],
)
def test_invalid_settings_are_rejected(options, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.under("/out", "/in/tables", **options)
