"""Sector indices, peer comparisons and sector classification history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.windows import ticker_window, expanding_window, trailing_window
from barwright.operators.cleaning import get_latest_records, with_sector
from barwright.operators.joins import as_of_join, join_sector_metrics

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Returns with a rolling standard deviation below this threshold are treated as constant.
MIN_STDDEV = 1e-6


def compute_index_levels(
    returns: DataFrame, sector_map: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted daily index per sector, compounded from ``base``."""
    sector_returns = (
        _get_returns_with_sector(returns, sector_map)
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("members"), F.avg("daily_return").alias("sector_return")
        )
    )
    cumulative_window = expanding_window(Window.partitionBy("sector").orderBy("date"))
    return sector_returns.withColumn(
        "index_level",
        base * F.product(1 + F.col("sector_return")).over(cumulative_window),
    )


def compute_rolling_peer_correlation(
    returns: DataFrame, sector_map: DataFrame, period: int = 60, min_rows: int = 20
) -> DataFrame:
    """Compute each ticker's rolling correlation with the mean return of its sector peers.

    The peer mean is derived from the sector total minus the ticker's own return, which avoids a
    pairwise join. Integer and fractional parts are summed separately so that one extreme outlier
    does not destroy the floating-point precision of its peers' returns.
    """
    ticker_return = F.col("daily_return")
    peer_return = F.col("peer_return")
    int_part = F.rint(ticker_return)
    frac_part = ticker_return - F.rint(ticker_return)
    member_returns = _get_returns_with_sector(returns, sector_map)
    sector_totals = member_returns.groupBy("sector", "date").agg(
        F.sum(int_part).alias("units"),
        F.sum(frac_part).alias("fractions"),
        (F.count("*") - 1).alias("peers"),
    )
    totals_with_peers = sector_totals.filter(F.col("peers") > 0)
    joined = join_sector_metrics(
        member_returns, totals_with_peers, ["sector", "date"]
    ).withColumn(
        "peer_return",
        ((F.col("units") - int_part) + (F.col("fractions") - frac_part))
        / F.col("peers"),
    )

    window = ticker_window()
    rolling_window = trailing_window(window, period)
    stats = joined.withColumns(
        {
            "rows": F.least(F.row_number().over(window), F.lit(period + 1)),
            "own_std": F.stddev_samp(ticker_return).over(rolling_window),
            "peer_std": F.stddev_samp(peer_return).over(rolling_window),
            "covariance": F.covar_samp(ticker_return, peer_return).over(rolling_window),
        }
    )
    is_valid = (F.col("rows") >= min_rows) & (
        F.least("own_std", "peer_std") >= MIN_STDDEV
    )
    correlation = F.when(
        is_valid, F.try_divide("covariance", F.col("own_std") * F.col("peer_std"))
    )
    return stats.select(
        "ticker", "date", "sector", peer_return, correlation.alias("correlation")
    )


def compute_return_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5_000
) -> DataFrame:
    """Estimate return ``percentiles`` per sector, with relative rank error ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        gold.filter(F.col("daily_return").isNotNull())
        .groupBy("sector")
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx("daily_return", probabilities, accuracy).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return quantiles.select(
        "sector", "return_count", F.inline(F.arrays_zip("percentile", "estimate"))
    ).select("sector", "percentile", "return_count", "estimate")


def get_latest_sector_changes(changes: DataFrame) -> DataFrame:
    """Return the latest sector change per ticker and effective date, dropping null dates."""
    dated_changes = changes.filter(F.col("effective_date").isNotNull())
    return get_latest_records(dated_changes, ["ticker", "effective_date"], "change_id")


def with_point_in_time_sector(
    bars: DataFrame, sector_map: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the ``sector`` as of each bar's date, using ``sector_map`` before the first change."""
    latest_changes = get_latest_sector_changes(changes).select(
        "ticker",
        F.col("effective_date").alias("date"),
        F.col("sector").alias("new_sector"),
        "change_id",
    )
    sector = F.when(F.col("change_id").isNull(), F.col("sector")).otherwise(
        F.col("new_sector")
    )
    return with_sector(as_of_join(bars, latest_changes), sector_map).select(
        *bars.columns, sector.alias("sector")
    )


def with_validity_periods(assignments: DataFrame) -> DataFrame:
    """Add SCD Type 2 ``version`` and ``valid_to`` to rows of ``ticker, valid_from, sector``.

    A null ``valid_from`` means the period has no lower bound. A row that repeats the previous
    sector does not start a new period and gets a null ``version``.
    """
    window = Window.partitionBy("ticker").orderBy(F.asc_nulls_first("valid_from"))
    is_period_start = (F.row_number().over(window) == 1) | ~F.col("sector").eqNullSafe(
        F.lag("sector").over(window)
    )
    period_window = Window.partitionBy("ticker", "opens").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        assignments.withColumn("opens", is_period_start)
        .withColumns(
            {
                "version": F.when(F.col("opens"), F.row_number().over(period_window)),
                "valid_to": F.when(
                    F.col("opens"), F.lead("valid_from").over(period_window)
                ),
            }
        )
        .drop("opens")
    )


def _get_returns_with_sector(returns: DataFrame, sector_map: DataFrame) -> DataFrame:
    enriched = with_sector(returns.select("ticker", "date", "daily_return"), sector_map)
    return enriched.filter(
        F.col("sector").isNotNull() & F.col("daily_return").isNotNull()
    )
