"""Word shingling, MinHash LSH banding, and exact Jaccard similarity for a few hundred sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farecraft.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    splitmix64_mix,
    value_counts,
)
from farecraft.llm.words import hash_strings, split_words

# An odd 64-bit multiplier derived from the golden ratio.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that reaches ``recall`` for pairs at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``size``-word shingles in text order, and the count per text.

    A text with fewer than ``size`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.utf8_lower(texts))
    padding = size - 1
    padded = np.zeros(len(words.ids) + padding * len(texts), np.uint64)
    positions = np.arange(len(words.ids)) + padding * words.owners
    padded[positions] = hash_strings(words.vocabulary)[words.ids]
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(size):
        rolling_hashes = (
            rolling_hashes * _STEP + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(words.counts - padding, words.counts > 0)
    starts = lengths_to_offsets(words.counts + padding)[:-1]
    return splitmix64_mix(rolling_hashes[concat_ranges(starts, counts)]), counts


def band_hashes(hashes: np.ndarray, counts: np.ndarray, banding: Banding) -> np.ndarray:
    """Return a row of LSH bucket keys for each text with shingles. Bands do not share buckets."""
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    # The hashes are already well mixed, so each odd multiplier acts as a new random permutation.
    multipliers = splitmix64_mix(seeds * _STEP).astype(np.uint32) | 1
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    minhashes = [
        np.minimum.reduceat(np.multiply(values, m, permuted), starts)
        for m in multipliers
    ]
    keys = splitmix64_mix(seeds[: banding.bands, None])
    for row in np.reshape(minhashes, (banding.rows, banding.bands, len(starts))):
        keys = splitmix64_mix(keys + row)
    return keys.T.astype(np.int64)


def jaccard_matrix(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of the texts' shingle sets.

    Intersection sizes come from multiplying a text-by-shingle incidence matrix by its transpose,
    in blocks of columns to bound memory use.
    """
    n_texts = len(counts)
    _, columns = np.unique(hashes, return_inverse=True)
    columns, text_indices = np.divmod(
        value_counts(columns * n_texts + lengths_to_run_ids(counts))[0], n_texts
    )
    set_sizes = np.bincount(text_indices, minlength=n_texts)
    is_shared = np.bincount(columns)[columns] > 1
    columns = np.cumsum(run_starts(columns[is_shared])) - 1
    text_indices = text_indices[is_shared]

    intersections = np.zeros((n_texts, n_texts))
    block_width = math.ceil(_MATRIX_CELLS / n_texts)
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        start, stop = np.searchsorted(columns, (block_start, block_start + block_width))
        incidence = np.zeros((n_texts, columns[stop - 1] - block_start + 1), np.float32)
        incidence[text_indices[start:stop], columns[start:stop] - block_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / np.maximum(set_sizes[:, None] + set_sizes - intersections, 1)
