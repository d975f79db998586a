"""Build shingle sets and HyperMinHash sketches (Yu and Weber, 2020) for batches of texts.

The top bits of a hash select one of 256 buckets. Each bucket has a 16-bit register that encodes its minimum
hash as the number of leading zeros and the ten bits after the leading one. An empty bucket's register is 0.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loglantern.llm.words import (
    GOLDEN_RATIO_64,
    mixed,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lengths_to_positions,
    spaced_words,
)

_BUCKET_BITS = 8
NUM_BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_FRACTION_BITS = 53
_SHINGLES_PER_PRODUCT = 1024


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        """Split the hashes into one array per set."""
        return np.split(self.hashes, self.offsets[1:-1])

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes; diagonal entries are not meaningful."""
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = offsets_to_segment_ids(self.offsets)[is_shared]
        num_sets = len(self.offsets) - 1
        chunk_ids, columns = np.divmod(
            np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]] - 1, _SHINGLES_PER_PRODUCT
        )
        intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
        for chunk_id in np.unique(chunk_ids):
            membership = np.zeros((num_sets, _SHINGLES_PER_PRODUCT), np.float32)
            membership[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            intersection_sizes += (membership @ membership.T).astype(np.int64)
        return intersection_sizes

    def digest(self, half: int) -> np.ndarray:
        """Return one 64-bit half of each set's 128-bit digest, selected by `half` (0 or 1)."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mixed(self.hashes) if half else self.hashes, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


def _find_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices where the value changes or a new set begins."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's distinct shingles of `shingle_size` words. Shorter texts get one shingle, or none if they have no words."""
    words = spaced_words(texts)
    counts = np.diff(words.first)
    counts = np.maximum(counts - shingle_size + 1, np.minimum(counts, 1))
    hashes = words.run_hashes(shingle_size)[
        np.repeat(words.first[:-1], counts) + lengths_to_positions(counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = _find_run_starts(hashes, offsets)
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute HyperMinHash sketches, with one row of registers per set."""
    buckets = shingle_sets.hashes >> (64 - _BUCKET_BITS)
    min_indices = _find_run_starts(buckets, shingle_sets.offsets)
    remaining_bits = (shingle_sets.hashes[min_indices] << _BUCKET_BITS) >> (
        64 - _FRACTION_BITS
    )
    fraction, exponent = np.frexp(np.maximum(remaining_bits, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    leading_zeros = _FRACTION_BITS - exponent
    registers = np.zeros((len(shingle_sets.offsets) - 1, NUM_BUCKETS), np.uint16)
    registers[
        offsets_to_segment_ids(shingle_sets.offsets)[min_indices], buckets[min_indices]
    ] = (leading_zeros + 1) << _MANTISSA_BITS | mantissa
    return registers


def registers_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most `max_miss_rate` at the threshold, or else 1."""
    widths = [
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= max_miss_rate
    ]
    return max(widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one row of LSH band hashes per sketch. Sketches must come from non-empty sets.

    Short texts would otherwise collide on their empty buckets, so each empty bucket is first filled from a
    non-empty one, using its own fixed random probe sequence (Shrivastava, "Optimal densification", 2017).
    """
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    probe_hashes = mixed(
        np.arange(1, NUM_BUCKETS * NUM_BUCKETS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(NUM_BUCKETS, NUM_BUCKETS)
    for probe_buckets in probe_hashes.argsort(axis=0):
        probed_values = registers[rows, probe_buckets[buckets]]
        densified[rows, buckets] = probe_buckets[buckets] << 16 | probed_values
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    num_bands = NUM_BUCKETS // band_width
    register_hashes = mixed(
        densified + np.arange(NUM_BUCKETS, dtype=np.uint64) * GOLDEN_RATIO_64
    )[:, : num_bands * band_width]
    return (
        register_hashes.reshape(len(registers), num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    left_load = left_sizes[:, None] / NUM_BUCKETS
    right_load = right_sizes[:, None] / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    survival_probs = np.exp(-(left_load + right_load) * lower_bounds)
    density = (
        left_load
        * right_load
        / (left_load + right_load)
        * survival_probs
        * (1 - survival_probs)
    )
    return NUM_BUCKETS * (density * lower_bounds).sum(axis=1) / (1 << _MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and the number of occupied buckets it is based on."""
    num_matching = ((left == right) & (left != 0)).sum(axis=1)
    num_occupied = ((left | right) != 0).sum(axis=1)
    return (
        num_matching - expected_collisions(left_sizes, right_sizes)
    ) / num_occupied, num_occupied
