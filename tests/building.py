"""Helpers for building small test inputs and inspecting query plans."""

import datetime as dt
from collections.abc import Mapping, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.queries.catalog import with_shared_relations
from barwright.schemas import BAR
from tests.comparing import run_sql
from tests.odd_market import make_bar

START_DATE = dt.date(2024, 1, 1)


def day(offset: int) -> dt.date:
    return START_DATE + dt.timedelta(offset)


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``schema``. Missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_bars(spark: SparkSession, **closes: Sequence[float]) -> DataFrame:
    """Create bars on consecutive days from each ticker's closing prices."""
    rows = [
        make_bar(ticker, day(n), float(close))
        for ticker, series in closes.items()
        for n, close in enumerate(series)
    ]
    return make_df(spark, rows, BAR)


def make_packed_series(
    spark: SparkSession, returns: pd.DataFrame | Mapping[str, Sequence]
) -> DataFrame:
    """Create packed series from a day-by-ticker table, where NaN marks a missing return."""
    columns = [
        column.dropna() for _, column in pd.DataFrame(returns, dtype=float).items()
    ]
    table = pa.table(
        {
            "ticker": [column.name for column in columns],
            "days": pa.array(
                [list(column.index) for column in columns], pa.list_(pa.int32())
            ),
            "returns": pa.array(
                [column.to_numpy() for column in columns], pa.list_(pa.float64())
            ),
        }
    )
    return spark.createDataFrame(table)


def collect_in_date_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("ticker", "date").collect()]


def query_expected_df(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB. The query may reference shared relations such as ``gold``."""
    return run_sql(data_dir, with_shared_relations(sql)).to_pandas()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table_dir: str) -> set[Path]:
    """List Parquet files under ``table_dir`` as relative paths. Rewritten files get new names."""
    return {path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet")}


def get_rewritten_partitions(table_dir: str, files_before: set[Path]) -> set[str]:
    return {str(path.parent) for path in list_data_files(table_dir) ^ files_before}
