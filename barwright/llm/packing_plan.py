"""Plan the bin packing of chunks into sequences using only the histogram of chunk lengths.

A plan is a list of patterns with their repeat counts. Every step exhausts or nearly exhausts one
length, so a plan's size and cost depend on the capacity and not on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """The ordered chunk ``lengths`` in a sequence, and the number of ``times`` they are used."""

    lengths: tuple[int, ...]
    times: int


class ChunkInventory:
    """Counts of unpacked chunks by length, with an index of the sums a few chunks can reach.

    ``sums[k][total]`` is true if ``k`` available lengths add up to ``total``. It is indexed
    directly by total, so ruling out a gap that cannot be filled takes one lookup.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._index()

    def _index(self) -> None:
        size = len(self.counts)
        fft_size = 2 ** (MAX_COMPLEMENT * size).bit_length()
        spectrum = np.fft.rfft(self.counts > 0, fft_size)
        powers = spectrum ** np.arange(MAX_COMPLEMENT + 1)[:, None]
        self.sums = np.fft.irfft(powers, fft_size)[:, :size] > 0.5

    def consume(self, lengths: list[int]) -> PackingPattern:
        """Remove this combination from the inventory as many times as the counts allow."""
        required = np.bincount(lengths, minlength=len(self.counts))
        num_sequences = int((self.counts[lengths] // required[lengths]).min())
        self.counts -= num_sequences * required
        if not self.counts[lengths].all():
            self._index()
        return PackingPattern(tuple(sorted(lengths, reverse=True)), num_sequences)

    def complement(
        self, gap: int, num_chunks: int, remaining: np.ndarray
    ) -> list[int] | None:
        """Find ``num_chunks`` lengths in the ``remaining`` counts that sum to ``gap``, or ``None``.

        Short and scarce lengths are needed for later gaps, so balanced combinations are tried
        first, and pairs are tried from most to least available.
        """
        if not self.sums[num_chunks][gap]:
            return None
        if num_chunks == 0:
            return []
        candidates = np.arange((gap - 1) // num_chunks + 1, gap + 1)
        candidates = candidates[
            (remaining[candidates] > 0) & self.sums[num_chunks - 1][gap - candidates]
        ]
        if num_chunks == 2:
            pair_counts = np.minimum(remaining[candidates], remaining[gap - candidates])
            candidates = candidates[np.argsort(-pair_counts, kind="stable")]
        for length in candidates:
            remaining[length] -= 1
            other_lengths = self.complement(gap - length, num_chunks - 1, remaining)
            remaining[length] += 1
            if other_lengths is not None:
                return [int(length), *other_lengths]
        return None

    def fill(self, first_length: int, max_complement: int) -> list[int]:
        """Choose the chunk lengths for a sequence that starts with ``first_length``.

        Tries to fill the gap exactly with up to ``max_complement`` chunks. If that fails, adds the
        longest chunk that fits and retries.
        """
        remaining = self.counts.copy()
        selected = []
        gap = len(self.counts) - 1
        length = first_length
        while length:
            remaining[length] -= 1
            gap -= length
            selected.append(length)
            for num_chunks in range(max_complement + 1):
                if (
                    other_lengths := self.complement(gap, num_chunks, remaining)
                ) is not None:
                    return selected + other_lengths
            length = int(np.flatnonzero(remaining[: gap + 1]).max(initial=0))
        return selected


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` chunks of each length: exact fills first, the rest by best fit.

    When short chunks are scarce, using two or three to fill the gap after a long chunk leaves none
    for medium-length chunks. A second plan therefore limits long chunks to single-chunk
    complements, and the plan with fewer sequences is returned.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    partial_plans = (
        fill_by_complements(counts, capacity, limit) for limit in (MAX_COMPLEMENT, 1)
    )
    plans = [
        patterns + best_fit_decreasing(residual, capacity)
        for patterns, residual in partial_plans
    ]
    return min(plans, key=lambda plan: sum(pattern.times for pattern in plan))


def fill_by_complements(
    counts: Mapping[int, int], capacity: int, max_long_complement: int = MAX_COMPLEMENT
) -> tuple[list[PackingPattern], Counter]:
    """Build patterns for each length, longest first, and return them with the leftover counts.

    A pattern must fill the sequence exactly unless its first chunk exceeds half the capacity. Such
    a chunk needs a new sequence anyway, so it keeps the best fit currently available.
    """
    inventory = ChunkInventory(counts, capacity)
    patterns = []
    residual = Counter()
    for length in range(capacity, 0, -1):
        is_long = 2 * length > capacity
        while inventory.counts[length]:
            lengths = inventory.fill(
                length, max_long_complement if is_long else MAX_COMPLEMENT
            )
            if is_long or sum(lengths) == capacity:
                patterns.append(inventory.consume(lengths))
            else:
                residual[length] = inventory.consume([length]).times
    return patterns, residual


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place chunks, longest first, in the smallest gap that fits, batching equal lengths."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (gap_size for gap_size in by_gap if gap_size >= length),
                default=capacity,
            )
            lengths, available = (
                by_gap[gap].pop() if gap < capacity else PackingPattern((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_sequences = min(available, remaining // per_sequence)
            remaining -= per_sequence * num_sequences
            by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + per_sequence * (length,), num_sequences)
            )
            if lengths and num_sequences < available:
                by_gap[gap].append(PackingPattern(lengths, available - num_sequences))
            if not by_gap[gap]:
                del by_gap[gap]
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]
