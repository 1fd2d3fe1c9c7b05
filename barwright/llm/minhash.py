"""Executor-side helpers for the Jaccard join: shingling, MinHash LSH and exact similarity."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barwright.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    hash_words,
    mix64,
    run_starts,
)

MAX_HASHES = 192

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_PRODUCT = 2048


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> Banding:
    """Choose the most rows per band that still achieve ``recall``, minimizing false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    return Banding(math.ceil(math.log(1 - recall, 1 - threshold)), 1)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return a 64-bit hash per shingle of ``shingle_size`` words; shorter texts yield one shingle."""
    words = hash_words(texts)
    lengths = np.maximum(words.lengths, shingle_size)
    padded = np.insert(
        words.values, np.repeat(words.bounds[1:], lengths - words.lengths), 0
    )
    n_windows = len(padded) - shingle_size + 1
    rolling_hashes = padded[:n_windows]
    for shift in range(1, shingle_size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + padded[shift : shift + n_windows]
        )
    within_text = np.ones(len(padded), bool)
    within_text[np.cumsum(lengths)[:, None] - np.arange(1, shingle_size)] = False
    return RaggedArray(
        mix64(rolling_hashes[within_text[:n_windows]]),
        lengths_to_offsets(lengths - shingle_size + 1),
    )


def band_hashes(sets: RaggedArray, banding: Banding) -> np.ndarray:
    """Return one row of ``bands`` hashes per non-empty set; equal hashes indicate matching bands."""
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    multipliers = mix64(seeds).astype(np.uint32) | 1
    values = (sets.values >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.array(
        [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), sets.bounds[:-1]
            )
            for multiplier in multipliers
        ]
    )
    hashes = mix64(seeds[: banding.bands, None])
    for row in signatures.reshape(banding.rows, banding.bands, -1):
        hashes = mix64(hashes + row)
    return np.ascontiguousarray(hashes.T).view(np.int64)


def jaccard(
    sets: RaggedArray, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between sets in ``left_mask`` and ``right_mask``.

    Intersection sizes are products of binary incidence matrices, with one column per shingle found
    on both sides. Columns are ordered by first appearance, so each column block involves few sets
    unless many sets are actually similar. Entries comparing a set with itself are not valid.
    """
    n_sets = len(left_mask)
    shingle_ids = (
        pa.array(sets.values).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    entries = np.sort(shingle_ids * n_sets + sets.owners)
    shingle_ids, set_ids = np.divmod(entries[run_starts(entries)], n_sets)
    set_sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(shingle_ids) > 1
    for side_mask in (left_mask, right_mask):
        is_shared &= np.bincount(shingle_ids, side_mask[set_ids]) > 0
    columns, set_ids = (np.cumsum(is_shared) - 1)[
        shingle_ids[is_shared[shingle_ids]]
    ], set_ids[is_shared[shingle_ids]]

    def build_incidence(
        side_mask: np.ndarray, block: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        block_columns = columns[block] - columns[block.start]
        on_side = side_mask[set_ids[block]]
        is_present = np.bincount(set_ids[block][on_side], minlength=n_sets) > 0
        matrix = np.zeros((is_present.sum(), block_columns[-1] + 1), np.float32)
        matrix[
            (np.cumsum(is_present) - 1)[set_ids[block][on_side]], block_columns[on_side]
        ] = 1
        return np.flatnonzero(is_present[side_mask]), matrix

    overlap = np.zeros((left_mask.sum(), right_mask.sum()))
    starts = run_starts(columns // _COLUMNS_PER_PRODUCT).tolist()
    for block in map(slice, starts, [*starts[1:], len(columns)]):
        (left_idx, left_matrix), (right_idx, right_matrix) = build_incidence(
            left_mask, block
        ), build_incidence(right_mask, block)
        overlap[np.ix_(left_idx, right_idx)] += left_matrix @ right_matrix.T
    overlap /= set_sizes[left_mask, None] + set_sizes[right_mask] - overlap
    return overlap


def is_first_shared_bucket(
    bucket_ids: np.ndarray,
    local_mask: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Return whether each pair's first shared bucket is selected by ``local_mask``.

    Row ``i`` of ``bucket_ids`` holds the bucket of set ``i`` in each band. A candidate pair may
    collide in several buckets, so keeping only its first shared bucket deduplicates the pairs.
    """
    result = np.zeros((left_mask.sum(), right_mask.sum()), bool)
    for left_buckets, right_buckets, is_local in zip(
        bucket_ids[left_mask].T[::-1],
        bucket_ids[right_mask].T[::-1],
        local_mask[left_mask].T[::-1],
    ):
        np.copyto(
            result, is_local[:, None], where=left_buckets[:, None] == right_buckets
        )
    return result
