"""Infer a ticker's sector from the similarity of its returns to each sector's returns.

Each ticker is compared with one daily profile per sector, avoiding pairwise ticker comparisons. Its
own returns are excluded from its sector's profile, so every prediction is leave-one-out. Similarity
is computed by block matrix multiplication, which avoids creating a row per bar and sector.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import robust_scale
from barwright.functions.windows import ticker_window, unbounded_window
from barwright.models.result import ModelResult, log_and_build_result
from barwright.operators.cleaning import with_sector
from barwright.operators.series import days_held, pack_returns, to_matrix
from barwright.operators.tiles import block_count, block_of
from barwright.sources.scratch import materialise

# A similarity based on n overlapping days is scaled by sqrt(n / (n + SHRINKAGE_DAYS)).
SHRINKAGE_DAYS = 100


def infer_sectors(
    returns: DataFrame, sector_map: DataFrame, min_returns: int = 60
) -> ModelResult:
    """Return ``known_sector`` and ``predicted_sector`` for each ticker with enough returns.

    All mapped tickers contribute to the sector profiles, even those below ``min_returns``.
    """
    known_sectors = sector_map.filter(F.col("sector") != "")
    series = with_sector(pack_returns(_scale_returns(returns)), known_sectors)
    series = materialise(series.withColumnRenamed("sector", "known_sector"), "moves")
    labelled = series.filter(F.col("known_sector").isNotNull())
    eligible = series.filter(F.size("days") >= min_returns)

    similarities = _find_nearest_sectors(
        eligible, materialise(_build_sector_profiles(labelled), "sector-profiles")
    )
    best_matches = similarities.groupBy("ticker").agg(
        F.max(F.struct("likeness", "sector")).alias("best")
    )
    tickers = eligible.select("ticker", "known_sector")
    matched = materialise(
        tickers.join(best_matches, "ticker", "left"), "sector-matches"
    )

    # If a ticker shares no dates with a labelled one, fall back to the most common sector among
    # the other tickers.
    sector_counts = labelled.groupBy("known_sector").count()
    top_sectors = sector_counts.orderBy(F.desc("count"), F.desc("known_sector")).take(2)
    fallback = F.lit(None).cast("struct<others: int, sector: string>")
    for sector, ticker_count in top_sectors:
        peer_count = ticker_count - F.col("known_sector").eqNullSafe(sector).cast("int")
        candidate = F.struct(peer_count.alias("others"), F.lit(sector).alias("sector"))
        fallback = F.greatest(fallback, F.when(peer_count > 0, candidate))

    predicted_sector = F.coalesce("best.sector", fallback["sector"]).alias(
        "predicted_sector"
    )
    predictions = matched.select("ticker", "known_sector", predicted_sector)
    is_correct = (F.col("known_sector") == F.col("predicted_sector")).cast("int")
    return log_and_build_result(
        "sector inference",
        predictions,
        held_out_accuracy=predictions.agg(F.avg(is_correct)).first()[0],
    )


def _scale_returns(returns: DataFrame) -> DataFrame:
    """Normalise returns by their ticker's robust scale and compress outliers with asinh.

    This weights tickers equally and limits the effect of bad prices, which carry no sector signal.
    """
    scale = robust_scale("daily_return", unbounded_window(ticker_window()))
    return returns.filter(F.col("daily_return").isNotNull()).withColumn(
        "daily_return", F.asinh(F.zeroifnull(F.try_divide("daily_return", scale)))
    )


def _build_sector_profiles(labelled: DataFrame) -> DataFrame:
    """Build per-sector arrays of ``days``, return ``totals`` and ticker counts (``members``)."""
    exploded = labelled.select(
        "known_sector", F.inline(F.arrays_zip("days", "returns"))
    )
    daily_totals = exploded.groupBy(F.col("known_sector").alias("sector"), "days").agg(
        F.sum("returns").alias("totals"), F.count("*").alias("members")
    )
    points_agg = F.collect_list(F.struct("days", "totals", "members")).alias("points")
    profiles = daily_totals.groupBy("sector").agg(points_agg)
    return profiles.select("sector", "points.days", "points.totals", "points.members")


def _find_nearest_sectors(series: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find each ticker's most similar ``sector`` in every sector block with overlapping dates."""

    def select_best_sector(tickers: pa.Table, sectors: pa.Table) -> pa.Table:
        sectors = sectors.sort_by([("sector", "descending")])
        similarity = np.column_stack(
            [_sector_similarity(tickers, sectors), np.full(len(tickers), -np.inf)]
        )
        matched_idx = np.flatnonzero(np.isfinite(similarity).any(axis=1))
        return pa.table(
            {
                "ticker": tickers["ticker"].take(matched_idx),
                "sector": sectors["sector"].take(
                    similarity[matched_idx].argmax(axis=1)
                ),
                "likeness": similarity[matched_idx].max(axis=1),
            }
        )

    num_blocks = {"ticker": block_count(series), "sector": block_count(profiles)}
    grouped = [
        df.withColumn(f"{key}_block", block_of(key, F.lit(num_blocks[key])).cast("int"))
        .withColumn(
            f"{other_key}_block",
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_key] - 1))),
        )
        .groupBy("ticker_block", "sector_block")
        for df, key, other_key in (
            (series, "ticker", "sector"),
            (profiles, "sector", "ticker"),
        )
    ]
    schema = "ticker string, sector string, likeness double"
    return grouped[0].cogroup(grouped[1]).applyInArrow(select_best_sector, schema)


def _sector_similarity(tickers: pa.Table, sectors: pa.Table) -> np.ndarray:
    """Compute ticker-sector cosine similarity, shrunk towards zero when few days overlap."""
    days = days_held(tickers)
    returns = to_matrix(tickers, days)
    observed, returns = 1.0 - np.isnan(returns), np.nan_to_num(returns)
    totals, counts = (
        np.nan_to_num(to_matrix(sectors, days, name)) for name in ("totals", "members")
    )

    def compute_terms(
        subscripts: str, ticker_idx: np.ndarray, totals: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        sector_mask = np.minimum(counts, 1)
        sector_returns = totals * sector_mask / np.maximum(counts, 1)
        ticker_returns = returns[ticker_idx]
        ticker_mask = observed[ticker_idx]
        operands = (
            (ticker_returns, sector_returns),
            (ticker_returns**2, sector_mask),
            (ticker_mask, sector_returns**2),
            (ticker_mask, sector_mask),
        )
        return np.array(
            [np.einsum(subscripts, *pair, optimize=True) for pair in operands]
        )

    terms = compute_terms("td,sd->ts", np.arange(len(tickers)), totals, counts)
    positions = pc.index_in(tickers["known_sector"], sectors["sector"].combine_chunks())
    ticker_idx = np.flatnonzero(positions.is_valid())
    sector_idx = positions.drop_null().to_numpy()
    leave_one_out = (
        totals[sector_idx] - returns[ticker_idx],
        counts[sector_idx] - observed[ticker_idx],
    )
    terms[:, ticker_idx, sector_idx] = compute_terms(
        "td,td->t", ticker_idx, *leave_one_out
    )

    dot_products, ticker_sum_sq, sector_sum_sq, overlap = terms
    cosine = dot_products / np.maximum(
        np.sqrt(ticker_sum_sq * sector_sum_sq), np.finfo(float).tiny
    )
    return np.where(
        overlap > 0, cosine * np.sqrt(overlap / (overlap + SHRINKAGE_DAYS)), -np.inf
    )
