"""Find strongly correlated pairs with locality-sensitive hashing (LSH), avoiding an all-pairs scan.

Correlation is the cosine between centred return vectors, so random-hyperplane hashing applies
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002). However, a pair's
correlation covers only its common days, and returns outside that overlap must not mask it:

1. Split each history into calendar segments, short enough that any eligible pair shares whole ones.
   Standardise each segment, as well as the full history, and reduce it to its own bit sketch.
2. Hash each sketch into one bucket per band of bits. Bands widen as the market grows, which keeps
   buckets small and the cost well below quadratic. A ticker's segments share its band budget.
   Sketches are shuffled by segment before bucketing, to avoid shuffling a copy for every band.
3. Within each bucket, estimate correlation from the Hamming distance to select candidate pairs.
4. Compute exact correlations for the candidates. False negatives are possible; false positives are not.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators import correlation
from barwright.operators.series import (
    days_held,
    in_chunks,
    moving_series,
    rows_per_matrix,
    standardised,
    to_matrix,
)
from barwright.operators.tiles import TILE_SIDE, Tile, compare_in_tiles
from barwright.sources.scratch import materialise

# Minimum fraction of each ticker's returns that a pair's common days must cover.
MIN_OVERLAP = 0.5

MOVE_BITS, PRESENCE_BITS = 512, 128
TICKERS_PER_BUCKET = 4

# Approximate minimum fraction of either history covered by the whole segments a pair shares.
SHARED_PART = 1 / 3
SHORTEST_SEGMENT_DAYS, MIN_SEGMENT_RETURNS = 16, 8

# Allowed underestimate of the cosine similarity: about three standard errors of a sketch.
ESTIMATE_TOLERANCE = 0.15

# Returns are clipped to this multiple of their typical magnitude. A segment is also sketched
# unclipped if the cosine between its raw and clipped vectors is below SIMILARITY_THRESHOLD.
CLIP_LIMIT = 5.0
SIMILARITY_THRESHOLD = 0.9

# Sketches are much smaller than series, so their tiles are wider by this factor.
SKETCHES_PER_SERIES = 32

_SKETCH_SCHEMA = """ticker string, length long, segment_days int, segment int,
    moves array<long>, presence array<long>, bands int"""


def find_correlated_pairs(
    series: DataFrame,
    threshold: float = correlation.STRONG_CORRELATION,
    min_days: int = correlation.MIN_COMMON_DAYS,
    miss_rate: float = 0.05,
    seed: int = 0,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Return pairs with at least ``MIN_OVERLAP`` overlap and a correlation of ``threshold`` or more.

    ``miss_rate`` is the probability that banding misses a pair at the threshold with the minimum
    overlap; the false negative rate for other pairs is much lower.
    """
    series = materialise(moving_series(series, min_days), "series")
    bands = plan_bands(series.count(), threshold, miss_rate, seed)
    candidates = _find_candidate_pairs(
        build_segment_sketches(series, len(bands), seed), bands, threshold, side
    )
    exact_correlations = correlation.correlate_pairs(candidates, series, side)

    lengths = series.select("ticker", F.size("days"))
    strong_pairs = exact_correlations.filter(
        F.round("correlation", correlation.RANKING_DECIMALS) >= threshold
    )
    required_days = F.greatest(
        F.lit(min_days), MIN_OVERLAP * F.greatest("length_a", "length_b")
    )
    return (
        strong_pairs.join(lengths.toDF("ticker_a", "length_a"), "ticker_a")
        .join(lengths.toDF("ticker_b", "length_b"), "ticker_b")
        .filter(F.col("common_days") >= required_days)
        .select(exact_correlations.columns)
    )


def plan_bands(tickers: int, cosine: float, miss_rate: float, seed: int) -> np.ndarray:
    """Return the sketch bit indices for each LSH band."""
    band_width = max(1, math.ceil(math.log2(max(tickers, 1) / TICKERS_PER_BUCKET)))
    collision_probability = (1 - math.acos(cosine) / math.pi) ** band_width
    band_count = math.ceil(-math.log(miss_rate) / collision_probability)
    rng = np.random.default_rng(seed)
    return np.array(
        [rng.choice(MOVE_BITS, band_width, replace=False) for _ in range(band_count)]
    )


def build_segment_sketches(series: DataFrame, bands: int, seed: int) -> DataFrame:
    """Build each segment's sketches and allocate up to ``bands`` bands to each.

    Outliers are clipped so that a stock split in one ticker cannot mask its correlation with
    another. Segments dominated by outliers are also sketched unclipped, because a same-day crash
    may be all that correlates two tickers. Bands are allocated by day count or by variance.
    """
    max_length = series.agg(F.max(F.size("days"))).first()[0]

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        days = days_held(batch)
        matrix = to_matrix(batch, days)
        planes = np.array([_hyperplane_coordinates(seed, day) for day in days])
        length = (~np.isnan(matrix)).sum(axis=1)
        variance = standardised(matrix) ** 2
        for segment_days, segment, ticker_rows, columns in _iter_segments(
            matrix, days, length, max_length
        ):
            raw, clipped = _standardise_raw_and_clipped(matrix[ticker_rows, columns])
            has_return = ~np.isnan(matrix[ticker_rows, columns])
            return_counts = has_return.sum(axis=1)
            variance_weight = variance[ticker_rows, columns].sum(axis=1)
            outlier_rows = np.flatnonzero(
                (raw * clipped).sum(axis=1) < SIMILARITY_THRESHOLD * (return_counts - 1)
            )
            sketch_rows = np.concatenate([np.arange(len(ticker_rows)), outlier_rows])

            bits = (
                np.vstack([clipped, raw[outlier_rows]]).astype(np.float32)
                @ planes[columns]
                > 0
            )
            band_weights = np.concatenate(
                [
                    np.maximum(return_counts, variance_weight),
                    variance_weight[outlier_rows],
                ]
            )
            band_counts = np.ceil(
                band_weights / length[ticker_rows[sketch_rows]] / SHARED_PART * bands
            ).astype(int)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].take(ticker_rows[sketch_rows]),
                    "length": length[ticker_rows[sketch_rows]].astype(np.int64),
                    "segment_days": np.full(len(sketch_rows), segment_days, np.int32),
                    "segment": np.full(len(sketch_rows), segment, np.int32),
                    "moves": _pack_bits(bits),
                    "presence": _pack_bits(
                        has_return[sketch_rows] @ planes[columns, :PRESENCE_BITS] > 0
                    ),
                    "bands": band_counts.clip(0, bands).astype(np.int32),
                }
            )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            yield from sketch_batch(batch)

    return materialise(series.mapInArrow(sketch_partition, _SKETCH_SCHEMA), "sketches")


def _iter_segments(
    matrix: np.ndarray, days: np.ndarray, length: np.ndarray, max_length: int
) -> Iterator[tuple[int, int, np.ndarray, slice]]:
    """Yield (size in days, ID, non-constant rows, column slice) per segment, full history first.

    Each history uses two segment sizes: the powers of two just below a quarter and half its length.
    Eligible pairs differ in length by at most a factor of two, so they always share a size. The
    larger size is only needed to match longer histories, so those near ``max_length`` skip it.
    """
    yield 0, 0, np.arange(len(matrix)), slice(None)
    fine_size = 2 ** np.log2(length).astype(int) // 4
    coarse_size = np.where(8 * fine_size <= max_length, 2 * fine_size, fine_size)
    segment_sizes = np.maximum([fine_size, coarse_size], SHORTEST_SEGMENT_DAYS)
    for size in np.unique(segment_sizes):
        ticker_rows = np.flatnonzero((segment_sizes == size).any(axis=0))
        segment_ids, starts, widths = np.unique(
            days // size, return_index=True, return_counts=True
        )
        for segment_id, columns in zip(
            segment_ids, map(slice, starts, starts + widths)
        ):
            returns = matrix[ticker_rows, columns]
            is_eligible = np.fmin.reduce(returns, axis=1) < np.fmax.reduce(
                returns, axis=1
            )
            is_eligible &= (~np.isnan(returns)).sum(axis=1) >= MIN_SEGMENT_RETURNS
            if is_eligible.any():
                yield size, segment_id, ticker_rows[is_eligible], columns


def _standardise_raw_and_clipped(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.nanmean(np.sqrt(np.abs(returns)), axis=1, keepdims=True) ** 2
    with np.errstate(all="ignore"):
        return standardised(returns), standardised(
            returns.clip(-CLIP_LIMIT * scale, CLIP_LIMIT * scale)
        )


def _find_candidate_pairs(
    sketches: DataFrame, bands: np.ndarray, threshold: float, side: int
) -> DataFrame:
    """Return pairs that share a bucket and have similar sketches, once per matching segment."""

    def find_tile_candidates(tile: Tile) -> Iterator[pa.Table]:
        tickers = tile.members["ticker"]
        length = tile.members["length"].to_numpy()
        moves, presence = (
            pc.list_flatten(tile.members[name])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(length), -1)
            for name in ("moves", "presence")
        )
        for a, b in _iter_bucket_pairs(tile, moves, bands):
            has_similar_length = (length[a] >= MIN_OVERLAP * length[b]) & (
                length[b] >= MIN_OVERLAP * length[a]
            )
            a = a[has_similar_length]
            b = b[has_similar_length]
            overlap = _estimated_cosine(presence, a, b)
            is_candidate = overlap >= MIN_OVERLAP - 2 * ESTIMATE_TOLERANCE
            is_candidate &= (
                _estimated_cosine(moves, a, b)
                >= threshold * overlap - ESTIMATE_TOLERANCE
            )
            yield pa.table(
                {
                    "ticker_a": tickers.take(a[is_candidate]),
                    "ticker_b": tickers.take(b[is_candidate]),
                }
            )

    # The calendar bounds the number of segments. Segments with many sketches are split into tiles.
    segment_keys = ["segment_days", "segment"]
    block_count = F.ceil(F.count("*") / (SKETCHES_PER_SERIES * side)).alias("blocks")
    with_block_counts = sketches.join(
        F.broadcast(sketches.groupBy(*segment_keys).agg(block_count)), segment_keys
    )
    schema = "ticker_a string, ticker_b string"
    pairs = compare_in_tiles(
        with_block_counts, F.col("blocks"), find_tile_candidates, schema, segment_keys
    )
    return pairs.filter(F.col("ticker_a") != F.col("ticker_b"))


def _iter_bucket_pairs(
    tile: Tile, moves: np.ndarray, bands: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of (lower, higher) member indices that collide in a band both use."""
    bits = np.ascontiguousarray(np.unpackbits(moves.view(np.uint8), axis=1).T)
    band_counts = tile.members["bands"].to_numpy()
    bit_weights = 1 << np.arange(bands.shape[1])

    # For each band, sort the right side by bucket and find each left member's matching range.
    band_matches = []
    for band_index, band in enumerate(bands[: band_counts.max()]):
        buckets = bit_weights @ bits[band]
        columns = np.flatnonzero(band_counts[tile.right] > band_index)
        columns = columns[np.argsort(buckets[tile.right[columns]])]
        right_buckets = buckets[tile.right[columns]]
        left_buckets = buckets[tile.left]
        start = right_buckets.searchsorted(left_buckets)
        count = (right_buckets.searchsorted(left_buckets, "right") - start) * (
            band_counts[tile.left] > band_index
        )
        band_matches.append(
            [array.astype(np.int32) for array in (columns, start, count)]
        )

    chunk_size = rows_per_matrix(len(tile.right))
    for chunk_start in range(0, len(tile.left), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        left = tile.left[chunk]
        collisions = np.zeros((len(left), len(tile.right)), bool)
        for columns, start, count in band_matches:
            row = np.repeat(np.arange(len(left)), count[chunk])
            offset = start[chunk] + count[chunk] - count[chunk].cumsum()
            collisions[row, columns[offset[row] + np.arange(len(row))]] = True
        row, column = np.divmod(np.flatnonzero(collisions), len(tile.right))
        a, b = left[row], tile.right[column]
        yield (
            (a[a < b], b[a < b])
            if tile.on_diagonal
            else (np.minimum(a, b), np.maximum(a, b))
        )


def _hyperplane_coordinates(seed: int, day: int) -> np.ndarray:
    """Return every hyperplane's coordinate for ``day``, deterministically across tasks."""
    return np.random.default_rng([seed, int(day) % 2**32]).standard_normal(
        MOVE_BITS, np.float32
    )


def _pack_bits(bits: np.ndarray) -> list[np.ndarray]:
    return list(np.packbits(bits, axis=1).view(np.int64))


def _estimated_cosine(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimate cosine similarity from the normalised Hamming distance between sketches."""
    hamming_distance = np.zeros(len(a), np.int32)
    for word in np.ascontiguousarray(sketches.T):
        hamming_distance += np.bitwise_count(word[a] ^ word[b])
    return np.cos(hamming_distance * (math.pi / (64 * sketches.shape[1])))
