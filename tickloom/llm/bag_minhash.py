"""BagMinHash signatures of bags of word shingles (Ertl, "BagMinHash", KDD 2018).

Weights are counts, so the weight levels are 1, 2, 3, ... Every shingle has a Poisson process of
rate 1 on each level, and a bag containing it w times uses levels 1 to w. Each point is assigned to
a random signature slot, which stores the minimum arrival time. The probability that two bags match
in a slot is then exactly their weighted Jaccard similarity.

Levels are grouped into a tree rather than simulated individually: {1}, {2}, {3, 4}, {5 .. 8} and so
on are each one process with the summed rate, and random bits assign each point to a single level.
A shingle thus needs about log2(w) processes, and each stops as soon as it exceeds the maximum
arrival time in the signature.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from tickloom.llm.words import hash_ngrams, split_words


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingle hashes and their counts per text, as ragged arrays sharing `offsets`."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The number of shingles in each bag, including duplicates."""
        return row_sums(self.counts, self.offsets)

    def occurrences(self) -> np.ndarray:
        """Expand bags to sets with one hash per shingle occurrence. Row lengths are `weights`."""
        occurrence_index = concat_ranges(0, self.counts).view(np.uint64)
        return np.repeat(self.shingles, self.counts) + occurrence_index * GOLDEN_GAMMA

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per bag. Equal bags have equal fingerprints."""
        hashes = mix64(self.shingles ^ mix64(self.counts))
        return np.column_stack(
            [row_sums(half, self.offsets) for half in (hashes, mix64(hashes))]
        )


def build_shingle_bags(texts: pa.Array, size: int) -> ShingleBags:
    """Build a bag of shingles of `size` consecutive lowercased words for each text.

    A shorter text yields one shingle, or none if it has no words.
    """
    words = split_words(pc.utf8_lower(texts))
    padded_offsets = counts_to_offsets(np.maximum(words.counts, size))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()

    weights = np.where(words.counts > 0, np.diff(padded_offsets) - size + 1, 0)
    shingles = mix64(
        hash_ngrams(hashes, size)[concat_ranges(padded_offsets[:-1], weights)]
    )
    offsets = counts_to_offsets(weights)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    runs = run_offsets(shingles, offsets_to_row_indices(offsets))
    return ShingleBags(
        shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)
    )


def signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Compute each bag's signature: the minimum arrival time per slot, or infinity if empty."""
    depths = np.frexp(bags.counts - 1)[1] + 1
    node = concat_ranges(0, depths)
    row, weight, shingle = (
        np.repeat(values, depths)
        for values in (offsets_to_row_indices(bags.offsets), bags.counts, bags.shingles)
    )
    levels_below = (1 << node) >> 1
    rate = np.maximum(levels_below, 1)
    level_limit = weight - levels_below
    seed = mix64(shingle ^ mix64(node))
    last_time = np.zeros(len(row))

    min_times = np.full((len(bags.offsets) - 1, n_slots), np.inf)
    n_drawn = 0
    while len(row):
        # The number of draws per step is independent of the bags, so all bags accumulate
        # identical arrival times.
        draw_indices = np.arange(
            n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64
        )
        gap_bits = mix64(seed + draw_indices[:, None] * GOLDEN_GAMMA)
        gaps = -np.log1p((gap_bits >> 11).view(np.int64) * -(2.0**-53))
        times = last_time + np.cumsum(gaps, axis=0) / rate

        assignment_bits = mix64(gap_bits)
        slot = ((assignment_bits >> 32) * n_slots >> 32).view(np.int64)
        level = assignment_bits.view(np.int64) & (rate - 1)
        valid_times = np.where(level < level_limit, times, np.inf)
        np.minimum.at(
            min_times.reshape(-1), (row * n_slots + slot).ravel(), valid_times.ravel()
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[row])
        row, rate, level_limit, seed, last_time = (
            values[active] for values in (row, rate, level_limit, seed, times[-1])
        )
        n_drawn += len(draw_indices)
    return min_times


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each to a 64-bit key."""
    slot_hashes = mix64(
        signature.view(np.uint64) ^ mix64(np.arange(signature.shape[1]))
    )
    return slot_hashes.reshape(len(signature), n_bands, -1).sum(axis=2).view(np.int64)


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute row-wise weighted Jaccard similarity. Two empty bags have similarity 0."""
    intersection = np.zeros(len(left.offsets) - 1, np.int64)
    row_bounds = zip(pairwise(left.offsets.tolist()), pairwise(right.offsets.tolist()))
    for row, ((left_start, left_end), (right_start, right_end)) in enumerate(
        row_bounds
    ):
        if right_start < right_end:
            hashes = left.shingles[left_start:left_end]
            idx = right_start + np.searchsorted(
                right.shingles[right_start : right_end - 1], hashes
            )
            min_counts = np.minimum(left.counts[left_start:left_end], right.counts[idx])
            intersection[row] = min_counts[right.shingles[idx] == hashes].sum()
    return intersection / np.maximum(left.weights + right.weights - intersection, 1)
