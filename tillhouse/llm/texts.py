"""Vectorised word splitting and hashing for Arrow strings, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_spans,
    mix_hash,
    lengths_to_offsets,
    ranges,
)

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _lower_two_byte_code_point(code_point: int) -> int:
    lower = chr(code_point).lower()
    return ord(lower) if len(lower) == 1 and len(lower.encode()) == 2 else code_point


LOWERCASE_CODE_POINTS = np.array(
    [_lower_two_byte_code_point(code_point) for code_point in range(0x800)], np.uint16
)


class Words(NamedTuple):
    """Word spans in a byte array. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack each slice of ``values`` into a binary value, or each matrix row if no offsets are given."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``max_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        for start, end in iter_bounded_spans(text_bytes(batch["text"])[1], max_bytes):
            yield batch.slice(start, end - start)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 bytes."""
    return np.frombuffer(bytearray(data).lower(), np.uint8)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase Latin, Greek and Cyrillic letters in valid UTF-8, preserving byte offsets."""
    folded = lower_ascii(data)
    lead_indices = np.flatnonzero((data & 0xE0) == 0xC0)
    code_points = LOWERCASE_CODE_POINTS[
        (data[lead_indices].astype(np.uint16) & 0x1F) << 6
        | (data[lead_indices + 1] & 0x3F)
    ]
    folded[lead_indices] = 0xC0 | (code_points >> 6)
    folded[lead_indices + 1] = 0x80 | (code_points & 0x3F)
    return folded


def split_at_spaces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _words_from_mask(
        np.frombuffer(bytearray(data).translate(NOT_SPACE), bool), offsets
    )


def split_at_punctuation(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split valid UTF-8 into alphanumeric words.

    All non-ASCII characters count as letters except U+0080 to U+00BF and U+2000 to U+20BF, which
    cover typographic spaces, quotes, dashes and currency symbols.
    """
    in_word = np.frombuffer(bytearray(data).translate(LETTER_OR_DIGIT), bool)
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_indices = np.flatnonzero(data == 0xE2)
    in_word[lead_indices[data[lead_indices + 1] <= 0x82][:, None] + np.arange(3)] = (
        False
    )
    return _words_from_mask(in_word, offsets)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the first eight bytes of each span as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """Compute a 64-bit hash over the full length of each word."""
    hashes = mix_hash(leading_bytes(data, words.starts, words.lengths))
    long_word_indices = np.flatnonzero(words.lengths > 8)
    extra_block_counts = (words.lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_block_counts)
    byte_offsets = 8 * ranges(1, extra_block_counts)
    blocks = leading_bytes(
        data,
        words.starts[word_indices] + byte_offsets,
        words.lengths[word_indices] - byte_offsets,
    )
    block_hashes = mix_hash(blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_word_indices] += np.add.reduceat(
        block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
    )
    return hashes + words.lengths.astype(np.uint64)


def _words_from_mask(in_word: np.ndarray, offsets: np.ndarray) -> Words:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets))
