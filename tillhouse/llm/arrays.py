"""Small numpy building blocks for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into evenly spread unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts if they are laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each run, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each element lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last ends."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def is_duplicate_key(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys equals a neighbour."""
    starts = is_run_start(keys)
    return ~(starts & np.roll(starts, -1))


def lookup_indices(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The index of each value among the known ones, or ``len(known)`` if it is not there."""
    return (
        pc.index_in(pa.array(values), pa.array(known)).fill_null(len(known)).to_numpy()
    )


def compute_window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on; values past the end count as zero.

    The hash is a polynomial that is built by doubling, in about log2(width) passes.
    """
    padded = np.zeros(len(values) + width, np.uint64)
    padded[: len(values)] = values
    hashes, covered = padded, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * pow(GOLDEN_GAMMA, covered, 1 << 64) + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + padded[covered:]
            covered += 1
    return mix_hash(hashes[:-1])


def iter_bounded_spans(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split runs into consecutive spans of up to ``limit`` elements; a longer run stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield first, end
        first = end
