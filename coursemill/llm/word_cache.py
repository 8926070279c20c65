"""Word-level tokenization cache that avoids re-encoding repeated words.

Texts are split before every run of whitespace, and between a letter and a full stop or comma.
Tokenizers that pre-tokenize with a word pattern never cross these boundaries, so a text's token
ids are the concatenation of its words' token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursemill.llm.batches import to_list_array, value_offsets

# There is no eviction once the cache is full, since frequent words tend to appear early.
CACHE_BYTES = 40 << 20
NEW_WORDS_PER_BATCH = 30_000


class WordCache:
    """Maps texts to lists of token ids, calling `encode_words` only on cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[first_word_indices], ids.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch, which is smaller than the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        is_new = np.ones(len(words), bool)
        is_new[batch_indices[cache_hits]] = False
        new_words = words.filter(is_new)
        starts = range(0, len(new_words), NEW_WORDS_PER_BATCH)
        chunks = (new_words[start : start + NEW_WORDS_PER_BATCH] for start in starts)
        new_ids = pa.concat_arrays([self._ids[:0], *map(self._encode_words, chunks)])
        ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        cache_arrays = (self._words, self._ids, new_words, new_ids)
        if sum(array.nbytes for array in cache_arrays) <= CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(
            np.argsort(
                np.concatenate([batch_indices[cache_hits], np.flatnonzero(is_new)])
            )
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and the index of each text's first word."""
    offsets = value_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[1 : len(data)] = (is_space[1:] & ~is_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    # Non-ASCII whitespace starts with one of these UTF-8 bytes. Skipping a split is always safe.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, offsets)
