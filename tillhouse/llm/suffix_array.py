"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space by
blockwise suffix sorting", 2007).

Only a sample of the suffixes is ranked in advance: those whose position, modulo the period, lies in
the cover. For any two suffixes, some shift smaller than the period puts both into the sample. If
their first ``PERIOD`` bytes match, two sample ranks therefore determine their order, regardless of
the common prefix length. The suffix array is produced bucket by bucket, never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import (
    is_duplicate_key,
    mix_hash,
    offsets_to_run_indices,
    find_run_offsets,
)

PERIOD = 64
# Difference cover: every residue modulo PERIOD is the difference of two of these values.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
BUCKET_SUFFIXES = 1 << 15
SAMPLES_PER_SPLITTER = 8

_IS_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
SHIFT_INTO_COVER = (_IS_IN_COVER[:, None, :] & _IS_IN_COVER[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts selected suffixes of a byte array."""

    def __init__(self, text: np.ndarray) -> None:
        self._prefixes = sliding_byte_windows(text, PERIOD)
        sample = np.add.outer(np.arange(0, len(text), PERIOD), COVER).ravel()
        self._rank_sample(sample[sample < len(text)])

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in order, in buckets of about ``bucket_size``."""
        sampled = positions[mix_hash(positions) % bucket_size < SAMPLES_PER_SPLITTER]
        splitters = self._sorted(sampled)[SAMPLES_PER_SPLITTER::SAMPLES_PER_SPLITTER]
        chunks = np.array_split(positions, len(positions) // bucket_size + 1)
        bucket_ids = np.concatenate(
            [self._splitters_before(chunk, splitters) for chunk in chunks]
        )
        for bucket in range(len(splitters) + 1):
            yield self._sorted(positions[bucket_ids == bucket])

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by its first ``PERIOD`` bytes, then break ties by prefix doubling."""
        keys = self._prefixes[sample]
        tied = np.argsort(keys)
        keys = keys[tied]
        output_idx = np.arange(len(sample))
        step = len(COVER)
        self._ranks = np.empty(len(sample), np.int64)
        while len(tied):
            group_offsets = find_run_offsets(keys)
            self._ranks[tied] = np.repeat(
                output_idx[group_offsets[:-1]], np.diff(group_offsets)
            )
            is_tied = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
            tied = tied[is_tied]
            output_idx = output_idx[is_tied]
            keys = (self._ranks[tied] << 32) + self._rank_of(tied + step)
            order = np.argsort(keys)
            tied = tied[order]
            keys = keys[order]
            step = 2 * step

    def _rank_of(self, sample_idx: np.ndarray) -> np.ndarray:
        """Look up sample ranks. They decrease past the text's end so shorter suffixes sort first."""
        last = len(self._ranks) - 1
        ranks = self._ranks[np.minimum(sample_idx, last)]
        return np.where(sample_idx <= last, ranks, last - sample_idx)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first ``PERIOD`` bytes match, returning -1, 0 or 1 for each."""
        shifted = (
            np.stack([left, right]) + SHIFT_INTO_COVER[left % PERIOD, right % PERIOD]
        )
        ranks = self._rank_of(
            shifted // PERIOD * len(COVER) + COVER.searchsorted(shifted % PERIOD)
        )
        return np.sign(ranks[0] - ranks[1])

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first ``PERIOD`` bytes, then quicksort all tied groups at once."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes)
        suffixes = positions[order]
        keys = prefixes[order]
        output_idx = np.arange(len(positions))
        while (is_tied := is_duplicate_key(keys)).any():
            output_idx = output_idx[is_tied]
            group_offsets = find_run_offsets(keys[is_tied])
            tied_suffixes = suffixes[output_idx]
            group_ids = offsets_to_run_indices(group_offsets)
            pivot_offsets = mix_hash(
                tied_suffixes[group_offsets[:-1]] + len(output_idx)
            ).view(np.int64) % np.diff(group_offsets)
            keys = 3 * group_ids + self._compare_tied(
                tied_suffixes,
                tied_suffixes[group_offsets[:-1] + pivot_offsets][group_ids],
            )
            order = np.argsort(keys)
            suffixes[output_idx], keys = tied_suffixes[order], keys[order]
        return suffixes

    def _splitters_before(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        prefixes = self._prefixes[positions]
        bounds = self._prefixes[splitters]
        low = bounds.searchsorted(prefixes, "left")
        high = bounds.searchsorted(prefixes, "right")
        while len(tied := np.flatnonzero(low < high)):
            middle = (low[tied] + high[tied]) // 2
            is_greater = self._compare_tied(positions[tied], splitters[middle]) > 0
            low[tied[is_greater]], high[tied[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
        return low


def sliding_byte_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Return a view of the ``length``-byte window at each position, zero-padded at the end."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    return np.ndarray(len(text), f"S{length}", padded, strides=1)


def flag_repeated_substrings(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position whose ``length``-byte substring also starts at another of ``positions``.

    Equal substrings are adjacent in the suffix array, so only adjacent entries are compared.
    """
    windows = sliding_byte_windows(text, length)
    is_repeated = np.zeros(len(text), bool)
    suffixes = positions[:0]
    for bucket in SuffixSorter(text).buckets(positions):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        is_repeated[suffixes[is_duplicate_key(windows[suffixes])]] = True
    return is_repeated[positions]
