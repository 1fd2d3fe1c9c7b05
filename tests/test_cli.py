"""End-to-end CLI tests covering config loading, output tables and printed reports."""

from pathlib import Path

import pytest

from barwright.cli import main
from barwright.config import Settings
from barwright.plans import layers, sector_history
from barwright.queries.catalog import get_reference_sql
from barwright.sources.tables import table_path
from barwright.streaming import jobs
from tests import odd_market
from tests.building import query_expected_df
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run(spark, settings, tmp_path, capsys):
    """Provide a function that runs the CLI on the paths in ``settings`` and returns its output."""
    config_path = tmp_path / "barwright.toml"
    config_path.write_text(f'data_dir = "{settings.data_dir}"\nroot = "{tmp_path}"\n')

    def run_cli(*args, status=0):
        assert main(["--config", str(config_path), *args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def assert_matches_reference_sql(query_name, df, settings):
    assert_same_rows(df, run_sql(settings.data_dir, get_reference_sql(query_name)))


def test_loads_example_settings():
    settings = Settings.from_file(Path(__file__).parents[1] / "barwright.example.toml")
    assert settings.gold_path == "data/layers/gold"


def test_default_command_builds_layers_and_subcommands_run_reports(
    spark, settings, run
):
    assert "no complete table" in run("summary", status=1)
    run()
    assert_matches_reference_sql(
        "layers_end_to_end", layers.gold_layer(spark, settings).read(), settings
    )
    assert "anomaly_flag_counts" in run("summary")
    assert "partition_id" in run("preview")
    assert "avg_volatility_pct" in run(
        "dashboard", "--sector", "Lenders", "--rows", "5"
    )
    assert "no rows" in run("dashboard", "--ticker", "NOBODY")
    assert "Lenders" in run("sql")
    assert "Query refused" in run("sql", "DROP TABLE gold", status=1)
    run("close-totals")
    assert spark.read.parquet(f"{settings.jobs_path}/close_totals").count() == 3


def test_silver_modes_updates_and_backfill(spark, settings, run):
    source_path = table_path(settings.data_dir, "daily_bars")
    run("--keep-nan", "silver", "--source", source_path)
    assert_matches_reference_sql(
        "silver_clean_keep_nan", layers.read_silver(spark, settings), settings
    )
    run("silver", "--source", source_path)
    run("gold")
    run("update")
    run("backfill", "2024-01-01", "2024-06-30")
    gold_df = layers.gold_layer(spark, settings).read()
    assert_matches_reference_sql("gold_incremental_refresh", gold_df, settings)
    assert_same_rows(
        spark.read.parquet(settings.gold_path).select(gold_df.columns), gold_df
    )


def test_keep_nan_retains_nan_bars_without_flagging_them_as_anomalies(
    spark, medium_dir, tmp_path
):
    config_path = tmp_path / "barwright.toml"
    config_path.write_text(f'data_dir = "{medium_dir}"\nroot = "{tmp_path}"\n')
    assert main(["--config", str(config_path), "--keep-nan"]) == 0

    expected_keys = query_expected_df(
        medium_dir,
        """SELECT DISTINCT ticker, date::DATE FROM downloaded
           WHERE ticker IS NOT NULL
             AND open + high + low + close + adj_close + volume IS NOT NULL""",
    )
    gold_df = spark.read.parquet(str(tmp_path / "gold"))
    assert gold_df.count() == len(expected_keys)
    assert not gold_df.filter("isnan(close) AND volume IS NULL").isEmpty()
    assert gold_df.filter(
        "isnan(z_score) OR isnan(std_return) AND anomaly_flag != 'NORMAL'"
    ).isEmpty()


def test_ingestion_and_sector_history_jobs(spark, settings, run):
    assert "bad_price" in run("import-files")
    run("validate")
    quarantined_df = spark.read.parquet(f"{settings.jobs_path}/quarantined_bars")
    reasons_df = quarantined_df.select("bar_id", "ticker", "date", "reasons")
    assert_matches_reference_sql("bar_validation_quarantine", reasons_df, settings)
    for _ in range(2):
        run("sector-history")
    history = sector_history.history_layer(
        spark, f"{settings.jobs_path}/sector_history"
    )
    assert_matches_reference_sql(
        "sector_history_merge", sector_history.read_periods(history), settings
    )


def test_stream_catch_up_processes_available_files(
    spark, settings, run, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("inbox")
    odd_market.write_rows(
        input_dir / "a.parquet", "price_ticks", odd_market.tables()["price_ticks"]
    )
    run("silver", "--source", table_path(settings.data_dir, "daily_bars"))
    run("stream", "alerts", str(input_dir), "--catch-up")
    job_outputs = {
        name: jobs.build_job(spark, settings, name, input_dir).read()
        for name in jobs.JOB_NAMES
    }
    assert_matches_reference_sql(
        "stream_price_move_alerts", job_outputs.pop("alerts"), settings
    )
    assert all(df.isEmpty() for df in job_outputs.values())


def test_catalog_query_prints_or_saves_result(spark, settings, run, tmp_path):
    assert "SPIKE" in run("query", "anomaly_flag_counts")
    run("query", "max_drawdown", "--output", str(tmp_path / "out"))
    assert_matches_reference_sql(
        "max_drawdown", spark.read.parquet(str(tmp_path / "out")), settings
    )
