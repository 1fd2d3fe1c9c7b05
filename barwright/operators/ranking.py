"""Top-N rankings with a ``position`` column. End the sort order with a unique key to break ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps a local top N; only the final rows are ranked."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows of each group.

    Spark also applies the row number limit before the shuffle, so even a very large group
    shuffles at most ``n`` rows per map task.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)
