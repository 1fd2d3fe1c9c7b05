"""Test that layer builds and merges shuffle bars without their indicator columns."""

import random

import pytest
from pyspark.sql import functions as F

from barwright.operators import refresh
from barwright.operators.cleaning import with_sector
from barwright.operators.indicators import with_indicators
from barwright.plans import layers, maintenance
from barwright.schemas import BAR, BAR_KEY, GOLD
from barwright.sources.layer import Layer
from barwright.sources.tables import create_sector_map
from tests.building import make_bars, day
from tests.comparing import assert_same_rows
from tests.measuring import measured

TICKERS, DAYS = 8, 360
BARS = TICKERS * DAYS


@pytest.fixture(scope="module")
def bars(spark):
    rng = random.Random(0)
    closes = {
        f"T{n}": [rng.uniform(90, 110) for _ in range(DAYS)] for n in range(TICKERS)
    }
    return make_bars(spark, **closes)


@pytest.fixture(scope="module")
def sectors(spark):
    return create_sector_map(spark, {"T0": "Fuels", "T1": "Lenders"})


@pytest.fixture(autouse=True)
def large_tables(configured, large_cells):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def recompute_gold(bars, sectors):
    return with_sector(with_indicators(bars), sectors).select(GOLD.names)


def test_write_gold_shuffles_each_bar_once(spark, settings, bars, sectors):
    with measured(spark) as metrics:
        gold = layers.write_gold(layers.gold_layer(spark, settings), bars, sectors)
    assert BARS <= metrics["shuffleWriteRecords"] < 1.1 * BARS
    assert_same_rows(gold.read(), recompute_gold(bars, sectors))


def test_incremental_refresh_does_not_shuffle_unaffected_rows(
    spark, settings, bars, sectors
):
    gold = layers.write_gold(layers.gold_layer(spark, settings), bars, sectors)
    is_updated = (F.col("ticker") == "T1") & F.col("date").isin(day(100), day(123))
    is_deleted = (F.col("ticker") == "T2") & (F.col("date") == day(200))
    updated_df = bars.withColumn(
        "close", F.when(is_updated, 7.0).otherwise(F.col("close"))
    )
    changes_df = updated_df.filter(is_updated | is_deleted).withColumn(
        "withdrawn", is_deleted
    )
    with measured(spark) as metrics:
        maintenance.apply_bar_changes(gold, with_sector(changes_df, sectors))
    assert metrics["shuffleWriteBytes"] < 20 * BARS
    assert_same_rows(
        gold.read(), recompute_gold(updated_df.filter(~is_deleted), sectors)
    )


def test_find_required_spans_shuffles_only_counts(spark, bars):
    changes_df = bars.filter(F.col("date") == day(105))
    with measured(spark) as metrics:
        spans = refresh.find_required_spans(
            changes_df, bars, F.trunc("date", "month")
        ).collect()
    assert len(spans) == 3 * TICKERS
    assert metrics["shuffleWriteRecords"] < BARS / 4


def test_backfill_does_not_shuffle_existing_rows(spark, settings, bars, sectors):
    gold = layers.write_gold(layers.gold_layer(spark, settings), bars, sectors)
    with measured(spark) as metrics:
        maintenance.backfill_gold(gold, bars, sectors, day(30), day(39))
    assert metrics["shuffleWriteRecords"] < BARS / 4
    assert_same_rows(gold.read(), recompute_gold(bars, sectors))


def test_upsert_shuffles_each_row_once(spark, tmp_path, bars):
    table = Layer(spark, str(tmp_path), BAR).write(bars)
    updates_df = bars.withColumn("volume", F.col("volume") + 1)
    with measured(spark) as metrics:
        table.upsert(updates_df, BAR_KEY, version="volume")
    assert metrics["shuffleWriteRecords"] < 2.1 * BARS
    assert_same_rows(table.read(), updates_df)


def test_gold_is_built_from_silver_with_one_shuffle(spark, settings, bars):
    silver = layers.silver_layer(spark, settings)
    silver.write(bars.to(silver.schema))
    with measured(spark) as metrics:
        gold_df = layers.build_gold(spark, settings)
    assert metrics["shuffleWriteRecords"] == gold_df.count() == BARS
