"""Shingling, b-bit MinHash signatures, and join keys for a multi-index Hamming join.

The Hamming distance between two signatures is the number of positions that differ. A signature is
split into m chunks. If two differ in fewer than m * (e + 1) positions, then by the pigeonhole
principle one chunk has at most e mismatches. Each chunk yields one key per combination of e masked
positions, so every pair within that distance is guaranteed to share a key (Norouzi et al., 2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from coursemill.llm.batches import Kernel

# A sketch starts with this many bits, each the parity of the shingles that hash to it. The number
# of differing bits is a lower bound on the size of two sets' symmetric difference, which prunes
# most pairs with no false negatives.
PARITY_BITS = 1024

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, sketch: binary>"

_SHINGLES_PER_STEP = 512
_MAX_CHUNK_LENGTH = 16


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate match criteria and the signature layout used to find candidate pairs."""

    shingle_words: int
    threshold: Fraction
    bits: int
    n_chunks: int
    chunk_length: int
    chunk_errors: int

    @classmethod
    def jaccard(
        cls,
        shingle_words: int = 5,
        threshold: float = 0.8,
        *,
        max_false_negative_rate: float = 1e-6,
        bits: int = 16,
        chunk_errors: int = 1,
        max_keys: int = 128,
    ) -> "Similarity":
        """Choose the most selective layout that needs at most `max_keys` keys and hashes per text.

        A pair exactly at the threshold exceeds the maximum Hamming distance with probability at
        most `max_false_negative_rate`. The probability drops sharply for more similar pairs.
        """
        if shingle_words < 1 or not 0 < threshold <= 1 or not 1 <= bits <= 16:
            raise ValueError(
                "Shingles need a word, a threshold in (0, 1], and 1 to 16 bits."
            )
        threshold_ratio = Fraction(threshold).limit_denominator(10_000)
        for length in range(_MAX_CHUNK_LENGTH, chunk_errors, -1):
            chunk_cost = max(length, math.comb(length, chunk_errors))
            for n_chunks in range(1, max_keys // chunk_cost + 1):
                layout = cls(
                    shingle_words, threshold_ratio, bits, n_chunks, length, chunk_errors
                )
                if layout.miss_chance <= max_false_negative_rate:
                    return layout
        raise ValueError(
            f"A threshold of {threshold} needs more than {max_keys} keys per text."
        )

    @property
    def n_hashes(self) -> int:
        return self.n_chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_chance(self) -> float:
        n, p_match = self.n_hashes, float(self.threshold)
        tail = range(self.max_distance + 1, n + 1)
        return sum(
            math.comb(n, d) * (1 - p_match) ** d * p_match ** (n - d) for d in tail
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of all distinct shingles in the text."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_size = min(self.shingle_words, len(words))
        shingles = hashes[: len(words) - shingle_size + 1]
        for offset in range(1, shingle_size):
            shingles = (
                shingles * np.uint64(0x9E3779B97F4A7C15)
                + hashes[offset:][: len(shingles)]
            )
        shingles = np.sort(_splitmix64_finalize(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        union_size = len(left) + len(right) - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def sketcher(self) -> Kernel:
        """Build a kernel computing each text's shingle count, digest, parity bits and signature."""
        multipliers = (
            _splitmix64_finalize(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1
        )[:, None]

        def compute_sketch(text: bytes) -> tuple[int, bytes, bytes]:
            shingles = self.shingles(text)
            min_hashes = np.full(self.n_hashes, np.iinfo(np.uint64).max)
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                hashes = multipliers * shingles[start : start + _SHINGLES_PER_STEP]
                min_hashes = np.minimum(min_hashes, hashes.min(axis=1))
            # The high bits of a minimum are mostly zero, and the low bits of a product mix poorly.
            signature = (min_hashes >> 16).astype(np.uint16) >> (16 - self.bits)
            counts = np.bincount(
                (shingles % PARITY_BITS).astype(np.intp), minlength=PARITY_BITS
            )
            packed = np.packbits(counts & 1).tobytes() + signature.tobytes()
            return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), packed

        schema = pa.struct(
            {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": pa.binary()}
        )
        return lambda texts: pa.array(
            map(compute_sketch, texts.cast(pa.binary()).to_pylist()), schema
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit join keys per signature."""
        positions = np.arange(1, self.n_hashes + 1, dtype=np.uint64) << 16
        terms = _splitmix64_finalize(signatures + positions).reshape(
            -1, self.n_chunks, self.chunk_length
        )
        chunk_sums = terms.sum(axis=2)
        masks = combinations(range(self.chunk_length), self.chunk_errors)
        keys = [chunk_sums - terms[:, :, list(mask)].sum(axis=2) for mask in masks]
        return np.hstack(keys).astype(np.int64)


class Sketches:
    """A batch's `n_shingles` and `sketch` columns, unpacked into NumPy arrays."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, similarity: Similarity):
        self._similarity = similarity
        self._sizes = batch["n_shingles"].to_numpy()
        packed = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
        packed = packed.reshape(-1, PARITY_BITS // 8 + 2 * similarity.n_hashes)
        self._parities = packed[:, : PARITY_BITS // 8].copy().view(np.uint64)
        self.signatures = packed[:, PARITY_BITS // 8 :].copy().view(np.uint16)

    def close_to(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that pass the size, parity and Hamming distance filters."""
        num, denom = self._similarity.threshold.as_integer_ratio()
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        parity_diffs = np.bitwise_count(
            self._parities[candidates] ^ self._parities[row]
        )
        min_sym_diff = np.maximum(
            parity_diffs.sum(axis=1, dtype=np.int64), np.abs(sizes - size)
        )
        candidates = candidates[
            min_sym_diff * (denom + num) <= (sizes + size) * (denom - num)
        ]
        distances = (self.signatures[candidates] != self.signatures[row]).sum(axis=1)
        return candidates[distances <= self._similarity.max_distance]
