"""Test as-of joins, salted joins and the broadcast size threshold."""

import pytest
from pyspark.sql import functions as F

from barwright.operators import joins
from barwright.queries import learning, performance
from barwright.queries.catalog import get_reference_sql
from tests.building import make_bars, day, collect_in_date_order, get_executed_plan
from tests.comparing import assert_same_rows, run_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "forward, strict, notes",
    [
        (False, False, [None, "x", "x", None, "y"]),
        (False, True, [None, None, "x", "x", None]),
        (True, False, ["x", "x", None, None, "y"]),
        (True, True, ["x", None, None, "y", None]),
    ],
)
def test_as_of_join_matches_nearest_event_even_if_value_is_null(
    spark, forward, strict, notes
):
    events_df = spark.createDataFrame(
        [
            ("A", day(1), "x"),
            ("A", day(3), None),
            ("A", day(4), "y"),
            ("B", day(0), "z"),
        ],
        "ticker string, date date, note string",
    )
    joined_df = joins.as_of_join(
        make_bars(spark, A=[1] * 5), events_df, forward, strict
    )
    assert collect_in_date_order(joined_df, "note") == notes


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_null_safe_join_and_splits_hot_key(spark, configured, how):
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 9) AS key"
    )
    lookup_df = spark.range(6).selectExpr("nullif(id, 0) AS key", "id * 10 AS found")
    expected_df = skewed_df.join(
        lookup_df.toDF("other", "found"), F.expr("key <=> other"), how
    ).drop("other")
    with configured({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        salted_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how)
        assert_same_rows(salted_df, expected_df)
        hot_key_df = salted_df.withColumn("task", F.spark_partition_id()).filter(
            "key IS NULL"
        )
        assert hot_key_df.select("task").distinct().count() > 1


@pytest.mark.parametrize("limit, broadcast", [(5, False), (6, True)])
def test_lookup_join_broadcasts_only_within_row_limit(
    spark, configured, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(50).selectExpr("id", "id % 9 AS key")
    lookup_df = spark.range(6).selectExpr("id AS key", "id * 10 AS found")
    with configured(NO_BROADCASTS):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], "id")
        assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast
        assert_same_rows(
            joined_df, df.filter("key < 6").withColumn("found", F.col("key") * 10)
        )


@pytest.mark.parametrize(
    "query",
    [performance.rolling_sector_correlation, learning.multivariate_bar_anomalies],
)
def test_sector_lookup_over_row_limit_is_not_broadcast(
    spark, odd_dir, configured, monkeypatch, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    with configured(NO_BROADCASTS):
        result_df = query(spark, odd_dir)
        assert "Broadcast" not in get_executed_plan(result_df)
        assert_same_rows(result_df, run_sql(odd_dir, get_reference_sql(query.__name__)))
