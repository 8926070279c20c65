"""Byte-level BPE encoding and decoding, with merges vectorized in numpy.

The symbols of many words are stored in one flat array. Each iteration looks up the rank of each
adjacent pair by binary search over the sorted pair keys, and merges every word's lowest-ranked pair
at once. Fully merged words are removed from the array. There is no shuffle; only the vocabulary is
broadcast.

In all three operators, null text is treated as empty and has no ids, text is never truncated, and
every row gets its own result, including duplicates. Output columns replace input columns of the
same name. Empty input produces empty output.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from coursemill.llm.batches import (
    to_list_array,
    kernel_udf,
    lengths_to_offsets,
    text_or_empty,
)
from coursemill.llm.frames import with_struct_fields
from coursemill.llm.word_cache import WordCache

# Bytes that a byte-level vocabulary maps to their own code points. The remaining bytes map, in
# order, to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Matches a word of Latin letters, which can skip the pre-tokenizer.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column. Added tokens in the text, such as EOS, are recognized."""
    encode_udf = kernel_udf(
        docs.sparkSession,
        "array<int>",
        lambda spec: _Codec(spec).encode,
        _load_tokenizer_spec(tokenizer_file),
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty(text_column)))


def decode(
    docs: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` text column.

    Null lists decode to an empty string, null or unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    decode_udf = kernel_udf(
        docs.sparkSession,
        "string",
        lambda spec: _Codec(spec).decode,
        _load_tokenizer_spec(tokenizer_file),
    )
    ids = F.coalesce(F.col(ids_column), F.array()).cast("array<bigint>")
    return docs.withColumn("decoded", decode_udf(ids))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Encode and decode the text in one pass, adding `token_ids` and `decoded` columns."""
    round_trip_udf = kernel_udf(
        docs.sparkSession,
        "struct<token_ids: array<int>, decoded: string>",
        lambda spec: _Codec(spec).round_trip,
        _load_tokenizer_spec(tokenizer_file),
    )
    return with_struct_fields(docs, round_trip_udf(text_or_empty(text_column)))


def _load_tokenizer_spec(tokenizer_file: str) -> str:
    """Read a `tokenizer.json`, validate that it is plain byte-level BPE and return the raw JSON."""
    spec_json = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(spec_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE",
        spec["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or any(char.isspace() or char in ".," for char in token["content"])
            for token in spec["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    return spec_json


class _MergeTable:
    """BPE merge rules stored as arrays for vectorized lookup."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._base = max(vocabulary.values()) + 1

        def to_pair_keys(token_pairs) -> np.ndarray:
            keys = (vocabulary[a] * self._base + vocabulary[b] for a, b in token_pairs)
            return np.fromiter(keys, np.int64)

        keys_by_rank = to_pair_keys(pairs)
        order = np.argsort(keys_by_rank)
        self._keys = np.append(keys_by_rank[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._seams = np.unique(
            to_pair_keys((left[-1], right[0]) for left, right in pairs)
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._base + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def apply(self, symbols: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Apply merges within each word. Return each token's id at its first byte, -1 elsewhere."""
        # A token cannot span two bytes that no merge rule joins, so splitting there breaks even
        # very long words into short ones.
        is_word_end[:-1] |= ~np.isin(
            self._pair_keys(symbols[:-1], symbols[1:]), self._seams
        )
        tokens = np.full(len(symbols), -1, np.int32)
        byte_offsets = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_indices = np.flatnonzero(~is_word_end)
        while len(symbols):
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            word_offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[byte_offsets[~is_active]] = symbols[~is_active]

            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left] = self._merged[ranks[left]]
            is_word_end[left], ranks[left], is_active[left + 1] = (
                is_word_end[left + 1],
                _NO_MERGE,
                False,
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[left] = True

            symbols, byte_offsets, ranks, is_word_end, is_merged = (
                values[is_active]
                for values in (symbols, byte_offsets, ranks, is_word_end, is_merged)
            )
            stale_indices = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & ~is_word_end[:-1]
            )
        return tokens


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), leftmost first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


class _Codec:
    """Arrow encoding and decoding kernels for one vocabulary."""

    def __init__(self, spec_json: str):
        spec = json.loads(spec_json)
        vocabulary = spec["model"]["vocab"]
        self._merges = _MergeTable(vocabulary, spec["model"]["merges"])
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        # Used only for its Unicode tables: another version would split some words differently.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

        unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(unprintable_bytes, 0x100)
        )
        self._written_as = {byte: codepoint for codepoint, byte in byte_decoder.items()}
        self._symbol_of = np.zeros(max(byte_decoder) + 1, np.int32)
        self._symbol_of[list(byte_decoder)] = [
            vocabulary[chr(codepoint)] for codepoint in byte_decoder
        ]

        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self._bytes_of = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )
        self.encode = WordCache(self._encode_words)

    def _pieces(self, word: str) -> list[str | int]:
        """Split a word into pre-tokens and added-token ids. Merges apply within a pre-token."""
        if _SINGLE_PRETOKEN_PATTERN.fullmatch(word) and not any(
            token in word for token in self._added
        ):
            return [word.encode().decode("latin-1").translate(self._written_as)]
        pretokens, cursor = [], 0
        while matches := [
            (start, -len(token), token)
            for token in self._added
            if (start := word.find(token, cursor)) >= 0
        ]:
            start, _, token = min(matches)
            pretokens += [
                pretoken for pretoken, _ in self._split(word[cursor:start])
            ] + [self._added[token]]
            cursor = start + len(token)
        return pretokens + [pretoken for pretoken, _ in self._split(word[cursor:])]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pretokens, word_offsets = [], [0]
        for word in words.to_pylist():
            pretokens += self._pieces(word)
            word_offsets.append(len(pretokens))
        added_ids = {
            index: pretoken
            for index, pretoken in enumerate(pretokens)
            if isinstance(pretoken, int)
        }
        for index in added_ids:
            pretokens[index] = "?"
        pretoken_offsets = lengths_to_offsets(
            np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        )
        symbols = self._symbol_of[
            np.frombuffer("".join(pretokens).encode("utf-16-le"), "<u2")
        ]
        symbols[pretoken_offsets[list(added_ids)]] = list(added_ids.values())
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[pretoken_offsets[1:] - 1] = True
        tokens = self._merges.apply(symbols, is_word_end)
        token_starts = np.flatnonzero(tokens >= 0)
        return to_list_array(
            np.searchsorted(token_starts, pretoken_offsets[word_offsets]),
            tokens[token_starts],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._bytes_of) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._bytes_of.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(id_lists).to_numpy()
        text_bytes = pc.binary_join(
            to_list_array(lengths_to_offsets(lengths), token_bytes), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )
