"""Vectorized shingle hashing and MinHash signatures for batches of sequences.

Sequences and sets are concatenated into one flat array; ``offsets`` marks the start of each.
"""

from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    ranges,
    is_run_start,
    compute_window_hashes,
)

SIGNATURE_BITS = 7
SIGNATURE_SIZE = 1 << SIGNATURE_BITS
EMPTY_BIN = np.iinfo(np.uint32).max

# Column b is the fixed pseudorandom order in which bins are probed to fill an empty bin b.
DENSIFICATION_ORDER = (
    mix_hash(np.arange(1, SIGNATURE_SIZE**2 + 1))
    .reshape(SIGNATURE_SIZE, -1)
    .argsort(axis=0)
)


def hash_shingles(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` non-zero values. A shorter sequence is one shingle."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if pad_lengths.any():
        values = np.insert(values, np.repeat(offsets[1:], pad_lengths), 0)
        lengths = lengths + pad_lengths
    tail_lengths = np.minimum(lengths, width - 1)
    is_full_window = np.ones(len(values), bool)
    is_full_window[ranges(np.cumsum(lengths) - tail_lengths, tail_lengths)] = False
    return compute_window_hashes(values, width)[is_full_window], lengths_to_offsets(
        lengths - tail_lengths
    )


def to_sorted_sets(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence."""
    hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.append(is_run_start(hashes), False)
    is_first_occurrence[offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-value MinHash signature per set.

    The fraction of positions at which two signatures match estimates their Jaccard similarity.
    Uses one-permutation hashing: each bin keeps its minimum, and empty bins are filled from others
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    sizes = np.diff(offsets)
    bin_idx = np.repeat(np.arange(len(sizes)) << SIGNATURE_BITS, sizes)
    bin_idx += (hashes >> (64 - SIGNATURE_BITS)).view(np.int64)
    minima = np.full(len(sizes) * SIGNATURE_SIZE, EMPTY_BIN, np.uint32)
    np.minimum.at(minima, bin_idx, hashes.astype(np.uint32) >> 1)
    signatures = minima.copy()
    empty_idx = np.flatnonzero(
        (minima == EMPTY_BIN) & np.repeat(sizes > 0, SIGNATURE_SIZE)
    )
    for source_bins in DENSIFICATION_ORDER:
        if not len(empty_idx):
            break
        target_bins = empty_idx & (SIGNATURE_SIZE - 1)
        signatures[empty_idx] = fill_values = minima[
            empty_idx - target_bins + source_bins[target_bins]
        ]
        empty_idx = empty_idx[fill_values == EMPTY_BIN]
    return signatures.reshape(-1, SIGNATURE_SIZE)
