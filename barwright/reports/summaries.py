"""Summary tables and previews of the gold layer. Metrics are neither scaled nor rounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.windows import expanding_window
from barwright.operators.partitioning import row_index_in_partition
from barwright.operators.ranking import top_n

SUMMARY_COLUMNS = (
    "date",
    "ticker",
    "sector",
    "daily_return",
    "volatility_20",
    "rsi",
    "anomaly_flag",
    "z_score",
)

PREVIEW_ROWS = 10

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def aggregate_return_totals(gold: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate the bar count, return count and return sum per group for the summary tables."""
    return gold.groupBy(*group_cols).agg(
        F.count("*").alias("bars"),
        F.count("daily_return").alias("returns"),
        F.sum("daily_return").alias("return_sum"),
    )


def compute_mean_returns(totals: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean and count of returns for each non-null value of ``group_col``."""
    return_count = F.sum("returns")
    return (
        totals.filter(F.col(group_col).isNotNull() & (F.col("returns") > 0))
        .groupBy(group_col)
        .agg(
            (F.sum("return_sum") / return_count).alias("avg_daily_return"),
            return_count.alias("records"),
        )
    )


def sector_summary(totals: DataFrame, ranks: int = 5) -> DataFrame:
    """Compute mean returns per sector, sorted by name, and rank the top and bottom ``ranks``."""
    sectors_df = compute_mean_returns(totals, "sector")
    summary_df = sectors_df.withColumn(
        "total_records", sectors_df.select(F.sum("records")).scalar()
    )
    for rank_col, direction in (("best_rank", F.desc), ("worst_rank", F.asc)):
        ranked_df = top_n(sectors_df, ranks, [direction("avg_daily_return"), "sector"])
        summary_df = summary_df.join(
            ranked_df.select("sector", F.col("position").alias(rank_col)),
            "sector",
            "left",
        )
    return summary_df.orderBy("sector")


def best_tickers(totals: DataFrame, rows: int = 20) -> DataFrame:
    """Return the tickers with the highest mean daily return."""
    return top_n(
        compute_mean_returns(totals, "ticker"),
        rows,
        [F.desc("avg_daily_return"), "ticker"],
    )


def flag_counts(totals: DataFrame) -> DataFrame:
    """Count the bars for each of the three anomaly flags, most frequent first."""
    counts_df = totals.groupBy("anomaly_flag").agg(F.sum("bars").alias("records"))
    return top_n(counts_df, 3, [F.desc("records"), "anomaly_flag"])


def highest_z_scores(gold: DataFrame, rows: int = 20) -> DataFrame:
    """Return the bars with the highest z-scores.

    The window size puts an upper bound on the z-score, and many bars reach it. Scores are
    compared at six decimal places so that floating-point error does not break these ties.
    """
    scored_df = gold.filter(F.col("z_score").isNotNull()).select(
        "z_score", "date", "ticker", "sector", "daily_return", "anomaly_flag"
    )
    return top_n(scored_df, rows, [F.round("z_score", 6).desc(), "ticker", "date"])


def compute_market_breadth(gold: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner, spike and crash counts, and the advance-decline line."""
    daily_return = F.col("daily_return")
    flag = F.col("anomaly_flag")
    daily_df = gold.groupBy("date").agg(
        F.count("*").alias("tickers"),
        F.count_if(daily_return > 0).alias("advancers"),
        F.count_if(daily_return < 0).alias("decliners"),
        F.count_if(flag == "SPIKE").alias("spikes"),
        F.count_if(flag == "CRASH").alias("crashes"),
    )
    # The aggregate has one row per day, so an unpartitioned window is safe at any market size.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        expanding_window(Window.orderBy("date"))
    )
    return daily_df.withColumn("advance_decline_line", advance_decline_line)


def compute_yearly_sector_returns(gold: DataFrame) -> DataFrame:
    """Compute the bar count, distinct ticker count and mean return per calendar year and sector."""
    return gold.groupBy(F.year("date").alias("year"), "sector").agg(
        F.count("*").alias("records"),
        F.count_distinct("ticker").alias("tickers"),
        F.avg("daily_return").alias("avg_daily_return"),
    )


def build_monthly_anomaly_sketches(gold: DataFrame) -> DataFrame:
    """Count anomalies and build a HyperLogLog sketch of their tickers per month and flag."""
    # Tickers are hashed first because the sketch would skip the empty string.
    return (
        gold.filter(F.col("anomaly_flag") != "NORMAL")
        .groupBy(F.trunc("date", "month").alias("month_start"), "anomaly_flag")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(F.xxhash64("ticker"), SKETCH_PRECISION).alias("tickers"),
        )
    )


def estimate_anomalous_tickers(sketches_df: DataFrame) -> DataFrame:
    """Roll up the monthly anomaly sketches by month, year and ``all`` without rescanning bars."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("period", "anomaly_flag")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("approx_tickers"),
        )
    )


def preview_rows(gold: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the summary columns for up to ``rows`` arbitrary rows."""
    return gold.select(*SUMMARY_COLUMNS).limit(rows)


def preview_partitions(
    gold: DataFrame, rows: int = 8, min_partitions: int = 4
) -> DataFrame:
    """Return the first rows of each Spark partition of stored gold to inspect its distribution."""
    summary_df = gold.select(*SUMMARY_COLUMNS)
    if summary_df.rdd.getNumPartitions() < min_partitions:
        summary_df = summary_df.repartition(min_partitions)
    numbered_df = summary_df.select(
        F.spark_partition_id().alias("partition_id"),
        (row_index_in_partition() + 1).alias("row_no"),
        "*",
    )
    return numbered_df.filter(F.col("row_no") <= rows)
