"""Skew-aware joins of rows to per-group statistics, where one key may dominate the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import row_hash, unique_column_name
from barwright.operators.partitioning import get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 * 2**20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 96


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the staged ``groups``, whose ``size`` column is the row count per ``key``.

    A group larger than half an average partition is salted by ``salt_by`` into buckets of about
    that size. Only these hot keys are broadcast, and there are fewer than two per partition.
    ``how`` is ``inner`` or ``left``.
    """
    total_rows = groups.agg(F.sum(size)).first()[0] or 0
    n_buckets = F.ceil(
        F.col(size) / (total_rows // (2 * get_shuffle_partitions(rows)) + 1)
    )
    salt_col = unique_column_name(rows, "salt")
    hot_keys = groups.filter(n_buckets > 1).select(key, n_buckets.alias(salt_col))
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        salt_col, F.coalesce(F.pmod(F.xxhash64(salt_by), F.col(salt_col)), F.lit(0))
    )
    replicated = groups.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def join_hosts(
    rows: DataFrame, host: Column, host_stats: DataFrame, extra_bytes: Column | int = 0
) -> tuple[DataFrame, str]:
    """Left join the staged ``host_stats`` to ``rows`` as a struct column, null when unmatched.

    ``host_stats`` has a ``host`` and its number of ``pages``; the join is null-safe. It is
    broadcast if its estimated size is small, counting ``extra_bytes`` for each row's arrays.
    Otherwise large hosts are salted. Returns the joined DataFrame and the struct column's name.
    """
    key_col, size_col, stats_col = (
        unique_column_name(rows, f"host_{suffix}")
        for suffix in ("key", "size", "record")
    )
    keyed = rows.withColumn(key_col, F.struct(host.alias("host")))
    lookup = host_stats.select(
        F.struct("host").alias(key_col),
        F.col("pages").alias(size_col),
        F.struct("*").alias(stats_col),
    )
    row_bytes = F.coalesce(F.octet_length("host"), F.lit(0)).cast("long") + ROW_BYTES
    if (
        host_stats.agg(F.sum(row_bytes + extra_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        joined = keyed.join(F.broadcast(lookup), key_col, "left")
    else:
        joined = join_groups(keyed, lookup, key_col, size_col, row_hash(rows), "left")
    return joined.drop(key_col, size_col), stats_col
