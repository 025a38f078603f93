"""Randomly shifted Hilbert curves over random projections of a set of vectors."""

from dataclasses import dataclass

import numpy as np

_BITS = 16
# Projections within this many standard deviations of the mean span half the hypercube's width.
_MAX_STDDEVS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of cell coordinates as big-endian bytes.

    The method is from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    # Interleaving the bits level by level gives the Gray code of the Hilbert index.
    gray = np.hstack(
        [(axes.T >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray, axis=1), axis=1)


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves that tend to sort vectors with similar directions close together.

    Each curve has its own projection and shift, so neighbours separated on one curve are likely
    to be close on another.
    """

    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, n_dims: int, seed: int) -> "Curves":
        """Centre and scale the curves on a sample of the vectors."""
        rng = np.random.default_rng(seed)
        projections = np.linalg.qr(
            rng.normal(size=(n_curves, sample.shape[1], n_dims))
        ).Q
        projected = _l2_normalize(sample) @ projections
        scale = 1 / (4 * _MAX_STDDEVS * max(projected.std(axis=1).mean(), 1e-9))
        means = projected.mean(axis=1, keepdims=True) * scale
        return cls(projections * scale, rng.uniform(0.25, 0.75, means.shape) - means)

    def keys(self, vectors: np.ndarray) -> list[tuple[bytes, ...]]:
        """Return each vector's sort keys, one per curve."""
        points = _l2_normalize(vectors) @ self.projections + self.offsets
        cells = (points * (1 << _BITS)).clip(0, (1 << _BITS) - 1)
        return list(zip(*(map(bytes, hilbert_keys(curve, _BITS)) for curve in cells)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)
