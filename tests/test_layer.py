"""Test layer merges: crash recovery, partition-level rewrites and visibility to Parquet readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwright.schemas import BAR, BAR_KEY
from barwright.sources.folders import Folder
from barwright.sources.layer import Layer, LayerNotFoundError, Layout
from tests.building import (
    make_bars,
    list_data_files,
    make_df,
    collect_in_date_order,
    get_rewritten_partitions,
)
from tests.comparing import read_raw_parquet
from tests.measuring import measured
from tests.odd_market import make_bar


def make_yearly_bars(spark, close_by_year):
    return make_df(
        spark,
        [
            make_bar("A", dt.date(year, 3, 15), close)
            for year, close in close_by_year.items()
        ],
        BAR,
    )


def read_verified_closes(table):
    """Return the close prices in date order, asserting that a raw Parquet read matches."""
    closes = collect_in_date_order(table.read(), "close")
    assert (
        read_raw_parquet(table.path, BAR.names).sort_by("date")["close"].to_pylist()
        == closes
    )
    return closes


@pytest.fixture
def table(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "table"), BAR, Layout(period="year", buckets=1))
    return layer.write(make_yearly_bars(spark, {2022: 1.0, 2023: 2.0}))


def test_full_write_overwrites_all_partitions_with_plain_parquet(
    spark, table, configured
):
    table.upsert(make_yearly_bars(spark, {2024: 3.0}), BAR_KEY)
    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.write(make_yearly_bars(spark, {2023: 9.0}))
    assert read_verified_closes(table) == [9]
    assert collect_in_date_order(spark.read.parquet(table.path), "close") == [9]


def test_upsert_rewrites_only_affected_partitions(spark, table, configured):
    files_before = list_data_files(table.path)
    with configured({"spark.sql.sources.partitionOverwriteMode": "static"}):
        table.upsert(make_yearly_bars(spark, {2023: 5.0, 2024: 6.0}), BAR_KEY)
    assert (
        read_verified_closes(table)
        == collect_in_date_order(spark.read.parquet(table.path), "close")
        == [1, 5, 6]
    )
    assert get_rewritten_partitions(table.path, files_before) == {
        "year=2023",
        "year=2024",
    }


def test_parallel_write_produces_one_file_per_partition(spark, tmp_path):
    bars_df = make_bars(spark, **{f"T{n}": [1] * 40 for n in range(30)}).repartition(6)
    Layer(spark, str(tmp_path), BAR, Layout(period="month", buckets=3)).write(bars_df)
    expected_partitions = [
        f"month={month}/bucket={n}" for month in (202401, 202402) for n in range(3)
    ]
    assert (
        sorted(str(path.parent) for path in list_data_files(tmp_path))
        == expected_partitions
    )


@pytest.mark.parametrize(
    "gigabytes, period, buckets",
    [(0, "year", 4), (100, "month", 14), (100_000, "month", 1024)],
)
def test_partition_granularity_scales_with_table_size(gigabytes, period, buckets):
    assert Layout().sized_for(gigabytes * 2**30) == Layout("date", period, buckets)


def test_delete_can_empty_partition_or_table(spark, table):
    table.upsert(make_yearly_bars(spark, {2022: 0.0}), BAR_KEY, delete=F.lit(True))
    assert read_verified_closes(table) == [2]
    table.upsert(
        make_yearly_bars(spark, {2023: 0.0, 2030: 0.0}), BAR_KEY, delete=F.lit(True)
    )
    assert read_verified_closes(table) == []


def test_upsert_ignores_stale_versions(spark, table):
    table.upsert(
        make_yearly_bars(spark, {2022: 1.5, 2023: 1.5}), BAR_KEY, version="close"
    )
    assert read_verified_closes(table) == [1.5, 2]


def test_write_failure_during_merge_leaves_table_unchanged(spark, table):
    # Simulate a write failure.
    def inject_write_failure(existing_df):
        return existing_df.withColumn(
            "close", F.raise_error("disk full").cast("double")
        )

    with pytest.raises(Exception, match="disk full"):
        table.rewrite(["year=2023"], inject_write_failure)
    assert read_verified_closes(table) == [1, 2]
    table.upsert(make_yearly_bars(spark, {2023: 5.0}), BAR_KEY)
    assert read_verified_closes(table) == [1, 5]


def test_next_writer_completes_interrupted_merge(spark, table, monkeypatch):
    original_add_note = Folder.add_note

    # Simulate a crash right after the commit record is written.
    def crash_after_commit(*args):
        original_add_note(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "add_note", crash_after_commit)
        changes_df = make_yearly_bars(spark, {2022: 0.0, 2023: 5.0})
        table.upsert(changes_df, BAR_KEY, delete=F.col("close") == 0)
    assert read_verified_closes(table) == [1, 2]
    Layer(spark, table.path, BAR).upsert(make_yearly_bars(spark, {2024: 6.0}), BAR_KEY)
    assert read_verified_closes(table) == [5, 6]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    def inject_concurrent_write(existing_df):
        Layer(spark, table.path, BAR).upsert(
            make_yearly_bars(spark, {2022: 7.0}), BAR_KEY
        )
        return existing_df.limit(0)

    with pytest.raises(FileExistsError):
        table.rewrite(["year=2023"], inject_concurrent_write)
    assert read_verified_closes(table) == [7, 2]


def test_rewrite_is_idempotent_per_token(table):
    for token in ("0", "0", "1"):
        table.rewrite(
            ["year=2023"], lambda df: df.withColumn("close", df.close + 1), token
        )
    assert read_verified_closes(table) == [1, 4]


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="year=2022"):
        table.rewrite(["year=2023"], lambda _: make_yearly_bars(spark, {2022: 8.0}))
    assert read_verified_closes(table) == [1, 2]


def test_upsert_preserves_existing_partition_layout(spark, table):
    monthly_table = Layer(spark, table.path, BAR, Layout(period="month"))
    monthly_table.upsert(make_yearly_bars(spark, {2023: 5.0}), BAR_KEY)
    assert monthly_table.cells_of(monthly_table.read()) == ["year=2022", "year=2023"]
    assert read_verified_closes(table) == [1, 5]


def test_read_rejects_partially_written_table(spark, tmp_path):
    make_yearly_bars(spark, {2022: 1.0}).write.parquet(str(tmp_path / "year=2022"))
    with pytest.raises(LayerNotFoundError, match="no complete table"):
        Layer(spark, str(tmp_path), BAR).create_if_missing().read()


def test_merge_writes_large_partitions_once(spark, table, large_cells):
    with measured(spark) as metrics:
        table.rewrite(["year=2022", "year=2023"], lambda df: df.filter("close = 2"))
    assert metrics["outputRecords"] == 1
    assert (
        read_verified_closes(table)
        == collect_in_date_order(spark.read.parquet(table.path), "close")
        == [2]
    )


@pytest.mark.parametrize("moved", [0, 1, 2])
def test_next_writer_completes_interrupted_partition_move(
    spark, table, configured, large_cells, monkeypatch, moved
):
    original_move, completed_moves = Folder.move, []

    # Simulate a crash after `moved` files have been moved.
    def crash_between_moves(*args):
        if len(completed_moves) == moved:
            raise RuntimeError("power cut")
        completed_moves.append(args)
        return original_move(*args)

    table.upsert(make_bars(spark, A=[9]), BAR_KEY)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "move", crash_between_moves)
        with configured({"spark.sql.files.maxRecordsPerFile": "1"}):
            table.upsert(make_bars(spark, A=[3, 4, 5]), BAR_KEY)
    assert read_verified_closes(table)[:2] == [1, 2]
    Layer(spark, table.path, BAR).finish_merge()
    assert read_verified_closes(table) == [1, 2, 3, 4, 5]


def test_failed_partition_move_falls_back_to_copy(
    spark, table, large_cells, monkeypatch
):
    monkeypatch.setattr(Folder, "move", lambda *_: False)
    table.upsert(make_yearly_bars(spark, {2023: 5.0}), BAR_KEY)
    assert read_verified_closes(table) == [1, 5]
