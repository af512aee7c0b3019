"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, ranges
from tillhouse.llm.texts import Words, hash_words, text_bytes

REMEMBERED_WORDS = 1_500_000
MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 500
SPACING_PROBE = " One  word,\tthen it's 42\r\nmore words.\n\n"


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and cached. The cache is bounded and is cleared when full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token_id
            for word in SPACING_PROBE.split()
            for token_id in self._ids_of(word)
        ]
        self._drops_spaces = per_word_ids == self._ids_of(SPACING_PROBE)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._drops_spaces:
            encoded = [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        starts, ends = (
            self._id_offsets[cache_indices + n][dict_encoded.indices.to_numpy()]
            for n in (0, 1)
        )
        counts = ends - starts
        return (
            self._ids[ranges(starts, counts)],
            lengths_to_offsets(counts)[words.offsets.to_numpy()],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return each distinct word's cache index, inserting misses. Match by hash, then by value."""
        if len(self._words) > REMEMBERED_WORDS or self._words.nbytes > MAX_CACHE_BYTES:
            self._forget()
        data, offsets = text_bytes(words)
        hashes = hash_words(data, Words(offsets[:-1], np.diff(offsets), offsets))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(words), int)
        cache_indices[order] = self._entries[
            np.minimum(positions, len(self._entries) - 1)
        ]
        is_miss = np.asarray(pc.not_equal(self._words.take(cache_indices), words))[
            order
        ]
        miss_indices = order[is_miss]
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_indices])
        self._entries = np.insert(
            self._entries, positions[is_miss], cache_indices[miss_indices]
        )
        self._learn(words.take(miss_indices))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        offsets = [self._id_offsets]
        num_cached_ids = len(self._ids)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                " ".join(batch.to_pylist()), add_special_tokens=False
            )
            word_ends = np.cumsum(pc.utf8_length(batch).to_numpy() + 1)
            token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            ids.append(np.array(encoded.ids, self._ids.dtype))
            offsets.append(num_cached_ids + np.searchsorted(token_starts, word_ends))
            num_cached_ids += len(encoded)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._id_offsets = np.concatenate(ids), np.concatenate(
            offsets, dtype=np.int32
        )

    def _forget(self) -> None:
        """Reset the cache to contain only the empty word, which has no token ids."""
        self._words, self._id_offsets = pa.array([""]), np.zeros(2, np.int32)
        self._hashes, self._entries = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._ids = np.empty(0, np.uint32)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
