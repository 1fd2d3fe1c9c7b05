"""Tests for reading downloads, CSV exports and bronze data, and for scratch storage."""

import dataclasses
import datetime as dt
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barwright.operators.cleaning import with_sector
from barwright.plans import intake
from barwright.schemas import BAR, TABLES
from barwright.sources import scratch
from barwright.sources.price_files import parse_price_files
from barwright.sources.tables import read_table, create_sector_map
from tests.building import make_bars, query_expected_df, make_df, get_executed_plan
from tests.comparing import assert_same_rows


def test_sector_map_from_dict_is_broadcast_joined(spark):
    joined_df = with_sector(
        make_bars(spark, A=[1], a=[1]), create_sector_map(spark, {"A": "Fuels"})
    )
    assert dict(joined_df.select("ticker", "sector").collect()) == {
        "A": "Fuels",
        "a": None,
    }
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)


def test_rejected_files_and_lines_include_raw_text_and_reason(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "price_files")
    result = intake.ingest_price_files(
        files, str(tmp_path / "bronze"), str(tmp_path / "bad")
    )
    rejected = {(row.file_id, row.line_no): row for row in result.rejected.collect()}
    assert {
        file_id: row.reason for (file_id, line), row in rejected.items() if line is None
    } == {
        5: "header_repeats_name",
        6: "header_lacks_date_or_close",
        7: "header_lacks_date_or_close",
        9: "header_lacks_date_or_close",
        10: "no_body",
        99: "no_ticker",
    }
    assert rejected[6, None].text == "date,open\n2024-01-02,1"
    assert rejected[0, 6][-2:] == ("wrong_field_count", "2024-03-01,1,2")
    assert rejected[2, 3].reason == "bad_volume"
    assert [rejected[3, line].reason for line in range(2, 8)] == ["bad_date"] * 6
    assert [rejected[4, line].reason for line in range(2, 8)] == ["bad_price"] * 6
    accepted = sorted(result.bronze.select("file_id", "line_no").collect())
    assert accepted == [(0, 2), (0, 4), (1, 2), (1, 4), (2, 2), (11, 2)]


def test_large_file_is_fully_parsed_across_multiple_partitions(spark):
    body = "date,close\n" + "2024-01-02,1\n" * 20_000
    files = make_df(
        spark, [{"file_id": 1, "ticker": "A", "body": body}], TABLES["price_files"]
    )
    partition_sizes = (
        parse_price_files(files).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in partition_sizes) == 20_000
    assert len(partition_sizes) > 1


def test_union_of_valid_and_quarantined_rows_equals_deduplicated_input(
    spark, odd_dir, tmp_path
):
    raw_df = read_table(spark, odd_dir, "daily_bars")
    calendar = read_table(spark, odd_dir, "trading_calendar")
    result = intake.validate_bars(
        raw_df, calendar, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert_same_rows(
        result.passed.union(result.quarantined.drop("reasons")), raw_df.distinct()
    )
    negative_volume_df = query_expected_df(
        odd_dir, "SELECT DISTINCT bar_id FROM daily_bars WHERE volume < 0"
    )
    assert result.failures["negative_volume"] == len(negative_volume_df)
    assert all(result.failures.values())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(
            scratch.materialise(spark.range(1), "x")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/x-"
    )
    assert scratch.new_scratch_path(cluster_session, "x") != scratch.new_scratch_path(
        cluster_session, "x"
    )


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_stub_session("yarn", {}), "x")
    assert scratch.new_scratch_path(make_stub_session("local[2]", {}), "x")
