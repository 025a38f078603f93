"""Shingle sets and their circulant MinHash signatures.

The method is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation"
(2022). An initial permutation randomizes the set's elements. A second one, circularly shifted by one
position per signature value, replaces the independent permutations of classic MinHash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillbook.llm.batches import Batches, as_bytes, slice_batches, matrix_to_list_array

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Map shingles to 2**18 positions so that both permutations fit in the CPU cache.
_POSITION_BITS = 18
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Shingling and MinHash LSH with `bands` bands of `band_rows` signature values each.

    A shingle set holds the 64-bit hashes of a text's distinct n-grams of `shingle_words` words, with
    ASCII letters lowercased. Shorter texts yield one shingle, and texts without words yield none.
    With the defaults, the probability that two sets share no bucket is five in a million at a
    Jaccard similarity of 0.75, and a hundred times lower at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct hashes of the text's shingles."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for start in range(width):
            hashes = hashes * _MULTIPLIER + words[start : start + len(hashes)]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and a view of the second, one column per circular shift."""
        rng = np.random.default_rng(self.seed)
        length = self.bands * self.band_rows
        initial_perm, ranks = (
            rng.permutation(1 << _POSITION_BITS).astype(np.int32) for _ in range(2)
        )
        return initial_perm, sliding_window_view(
            np.append(ranks, ranks[: length - 1]), length
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's `n_shingles`, 128-bit `fingerprint` and LSH `buckets`."""

        @F.arrow_udf("n_shingles long, fingerprint binary, buckets array<long>")
        def minhash_sketch(batches: Batches) -> Batches:
            permutations = self.permutations()
            for texts in slice_batches(batches):
                sets = [self.shingle_set(text) for text in as_bytes(texts)]
                signatures = np.stack(
                    [compute_signature(shingles, *permutations) for shingles in sets]
                )
                fields = {
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "buckets": matrix_to_list_array(self._buckets(signatures)),
                }
                yield pa.StructArray.from_arrays(fields.values(), fields.keys())

        return minhash_sketch(text)

    def shingles(self, text: Column) -> Column:
        """Return the text's shingle set as an array column."""

        @F.arrow_udf("array<long>")
        def shingle_hashes(batches: Batches) -> Batches:
            for texts in slice_batches(batches):
                sets = [
                    self.shingle_set(text).view(np.int64) for text in as_bytes(texts)
                ]
                yield pa.array(sets, pa.list_(pa.int64()))

        return shingle_hashes(text)

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and signature values into an LSH bucket id."""
        banded = signatures.astype(np.uint64).reshape(-1, self.band_rows, self.bands)
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64) * _MULTIPLIER
        for row in range(self.band_rows):
            buckets = (
                (buckets ^ buckets >> np.uint64(29)) + banded[:, row]
            ) * _MULTIPLIER
        return buckets.view(np.int64)


def compute_signature(
    shingles: np.ndarray, initial_perm: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return the shingle set's minimum rank under each shift, given the output of `permutations`."""
    positions = initial_perm[shingles >> np.uint64(64 - _POSITION_BITS)]
    signature = np.full(shifts.shape[1], 1 << _POSITION_BITS, np.int32)
    for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        ranks = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
        np.minimum(signature, ranks.min(axis=0), out=signature)
    return signature
