"""Streaming results match batch results regardless of arrival order and recover from crashes."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from barwright.queries import inputs
from barwright.queries.catalog import get_all_queries, get_reference_sql
from barwright.sources.folders import Folder
from barwright.sources.layer import Layout
from barwright.sources.tables import read_table, table_path
from barwright.streaming import bars, feed, runner
from barwright.streaming.replay import Replay
from barwright.streaming.runner import StreamJob, read_folder_stream
from tests import odd_market
from tests.building import (
    make_bars,
    list_data_files,
    query_expected_df,
    get_rewritten_partitions,
)
from tests.comparing import assert_same_rows, run_sql

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_crashes_before_and_after_merge_cause_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    original_add_note = Folder.add_note

    # Inject simulated crashes at two points in the merge process.
    def crash_after_merge_logged(folder, number, content):
        name = original_add_note(folder, number, content)
        if "pending" in content:
            raise RuntimeError("power cut")
        return name

    def crash_before_later_merge(folder, number, content):
        if number >= 4:
            raise RuntimeError("power cut")
        return original_add_note(folder, number, content)

    for failing_add_note in (crash_after_merge_logged, crash_before_later_merge):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Folder, "add_note", failing_add_note)
            STREAMING_QUERIES[name](spark, odd_dir, str(tmp_path))
    recovered_df = STREAMING_QUERIES[name](spark, odd_dir, str(tmp_path))
    assert_same_rows(recovered_df, run_sql(odd_dir, get_reference_sql(name)))


def make_trade(tick_id, day_offset, price=100.0):
    timestamp = dt.datetime(2024, 1, 1, 12, tzinfo=dt.UTC) + dt.timedelta(
        days=day_offset, seconds=tick_id
    )
    timestamps = dict.fromkeys(("traded_at", "received_at"), timestamp)
    return {
        "tick_id": tick_id,
        "ticker": "A",
        "price": price,
        "volume": 1,
        **timestamps,
    }


def test_deduplicates_late_trades_without_state_store(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    bars_path = str(tmp_path / "bars")
    checkpoint_path = str(tmp_path / "saved")
    input_dir.mkdir()
    trades_stream = read_folder_stream(spark, input_dir, "price_ticks")
    job = feed.interval_bars_job(trades_stream, bars_path, str(tmp_path / "late"))
    odd_market.write_rows(
        input_dir / "1.parquet", "price_ticks", [make_trade(n, n) for n in range(1, 30)]
    )
    job.catch_up(checkpoint_path)
    files_before = list_data_files(bars_path)

    # Corrupt the seen-ID files for all other days to verify that the batch does not read them.
    for seen_ids_file in sorted(list_data_files(f"{bars_path}_seen"))[1:]:
        (tmp_path / "bars_seen" / seen_ids_file).write_text("corrupted for the test")
    late_trades = [make_trade(1, 1), make_trade(0, 1, 90.0)] * 1_000
    odd_market.write_rows(input_dir / "2.parquet", "price_ticks", late_trades)
    query = job.start(checkpoint_path, availableNow=True)
    query.awaitTermination()

    assert query.lastProgress.stateOperators == []
    assert get_rewritten_partitions(bars_path, files_before) == {"day=20240102"}
    bars = job.read().orderBy("bar_start").select("open", "close", "volume").collect()
    assert bars == [(90, 100, 2)] + [(100, 100, 1)] * 28


def test_alerts_read_bars_once_per_ticker_and_day(spark, tmp_path):
    input_dir, read_calls = tmp_path / "inbox", []
    input_dir.mkdir()
    for tick_id, price in enumerate((103.0, 90.0)):
        odd_market.write_rows(
            input_dir / f"{tick_id}.parquet",
            "price_ticks",
            [make_trade(tick_id, 1, price)],
        )

    def read_bars():
        read_calls.append(True)
        return make_bars(spark, A=[100])

    file_per_batch_stream = read_folder_stream(
        spark, input_dir, "price_ticks", batch_bytes=1
    )
    job = feed.price_alerts_job(
        file_per_batch_stream, read_bars, str(tmp_path / "alerts")
    )
    alerts = (
        job.catch_up(str(tmp_path / "checkpoint"))
        .select("direction", "price")
        .collect()
    )
    assert sorted(alerts) == [("DOWN", 90), ("UP", 103)] and len(read_calls) == 1


def test_gold_matches_reference_after_each_batch(
    spark, odd_dir, tmp_path, tmp_path_factory
):
    tables = odd_market.tables()
    input_dir = tmp_path_factory.mktemp("inbox")
    ingested_rows = []
    sorted_bars = sorted(
        tables["daily_bars"], key=lambda row: row["date"] or dt.date.min
    )
    bars_stream = read_folder_stream(spark, input_dir, "daily_bars")
    sector_map = inputs.sector_map(spark, odd_dir)
    monthly_layout = Layout(period="month", buckets=2)
    job = bars.gold_job(bars_stream, sector_map, str(tmp_path / "gold"), monthly_layout)
    for batch_index, batch_rows in enumerate(
        [sorted_bars[2500:], sorted_bars[:900], sorted_bars[900:2500:97]]
    ):
        odd_market.write_rows(
            input_dir / f"{batch_index}.parquet", "daily_bars", batch_rows
        )
        ingested_rows += batch_rows
        ingested_tables = {
            "daily_bars": ingested_rows,
            "sector_map": tables["sector_map"],
        }
        data_dir = odd_market.write_tables(
            tmp_path_factory.mktemp("seen"), ingested_tables
        )
        gold_df = job.catch_up(str(tmp_path / "checkpoint")).drop("bar_id")
        assert_same_rows(
            gold_df, run_sql(data_dir, get_reference_sql("gold_indicators"))
        )


def test_late_trades_are_written_to_side_output_exactly_once(spark, odd_dir, tmp_path):
    STREAMING_QUERIES["stream_minute_bars"](spark, odd_dir, str(tmp_path))
    expected_df = query_expected_df(
        odd_dir,
        "SELECT tick_id FROM ticks WHERE received_at > traded_at + INTERVAL 10 MINUTES",
    )
    actual_ids = [
        row.tick_id for row in spark.read.parquet(str(tmp_path / "late")).collect()
    ]
    assert actual_ids and sorted(actual_ids) == sorted(expected_df.tick_id)


@pytest.mark.parametrize(
    "files, bytes_per_core, batches", [(1, 2**27, 3), (6, 2**27, 3), (6, 1, 6)]
)
def test_replay_delivers_each_row_once_in_bounded_batches(
    spark, odd_dir, tmp_path, monkeypatch, files, bytes_per_core, batches
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", bytes_per_core)
    ticks_df = read_table(spark, odd_dir, "price_ticks")
    batch_sizes = []
    ticks_df.repartition(files).write.parquet(table_path(str(tmp_path), "price_ticks"))
    replay = Replay(spark, str(tmp_path), "price_ticks")
    writer = replay.stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    replay.run(StreamJob(spark, writer, lambda: ticks_df))
    assert len(batch_sizes) == batches and sum(batch_sizes) == ticks_df.count()
