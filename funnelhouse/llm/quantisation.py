"""Balanced binary codes for vectors, learned by iterative quantisation (Gong and Lazebnik, 2011).

A rotation is fitted to align vectors with hypercube vertices, and the resulting signs form the
code. Codes from several rotations are concatenated and split into segments. Each rotation starts
from its own random projection of all dimensions, since neighbours may differ in low-variance
principal components as well as high-variance ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 128
_ROTATION_ITERATIONS = 20
_MIN_CODE_BITS = 128
_MAX_SEGMENTS = 2_048
_CALIBRATION_PAIRS = 2_000
_ENCODE_BATCH_SIZE = 500
# Centring balances the bits but widens angles between neighbours. This limits that to about 2x.
_MAX_CENTRE_NORM = 0.5
# Low-dimensional rotations end up similar, so jitter each one's centre to vary the hyperplanes.
_CENTRE_JITTER = 0.25


@dataclass(frozen=True)
class BinaryQuantiser:
    """Binary encoder with one hyperplane per bit and ``segment_bits`` bits per segment."""

    normals: np.ndarray
    offsets: np.ndarray
    segment_bits: int

    @property
    def segments(self) -> int:
        """The number of segments in a code."""
        return len(self.offsets) // self.segment_bits

    def encode(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Encode vectors as a uint32 matrix with one row per vector and one column per segment."""
        bit_weights = 1 << np.arange(self.segment_bits, dtype=np.uint32)
        codes = np.empty((len(vectors), self.segments), np.uint32)
        for start in range(0, len(vectors), _ENCODE_BATCH_SIZE):
            batch = slice(start, start + _ENCODE_BATCH_SIZE)
            bits = (
                _resize_and_normalise(vectors[batch], len(self.normals)) @ self.normals
                > self.offsets
            )
            codes[batch] = (
                bits.reshape(-1, self.segments, self.segment_bits) @ bit_weights
            )
        return codes


def fit_quantiser(
    sample: Sequence[np.ndarray],
    segment_bits: int,
    cosine: float,
    recall: float,
    seed: int = 0,
) -> BinaryQuantiser:
    """Fit rotations until the target ``recall`` is reached for pairs with similarity ``cosine``.

    A pair is recalled if at least one segment matches exactly. Training vectors lie unusually far
    from the fitted hyperplanes, so half of the sample is held out, and the target must be met for
    every type of calibration pair built from that half. More similar pairs have higher recall.
    Raises ``ValueError`` if the target cannot be met within the segment limit.
    """
    rng = np.random.default_rng(seed)
    dimension = int(np.bincount([len(vector) for vector in sample]).argmax())
    train, held_out = np.array_split(
        rng.permutation(_resize_and_normalise(sample, dimension)), 2
    )
    centre = train.mean(0)
    centre /= max(1.0, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
    centred = train - centre
    segment_bits = min(segment_bits, dimension, 32)
    anchors, positives = _make_calibration_pairs(
        held_out if len(held_out) else train, cosine, rng
    )

    normals, offsets, num_segments = [], [], 0
    recalled = np.zeros(positives.shape[:2], bool)
    bit_diffs = np.empty((*recalled.shape, 0), bool)
    while num_segments <= _MAX_SEGMENTS:
        projection = np.linalg.qr(rng.normal(size=(dimension, _BITS_PER_ROTATION))).Q
        planes = projection @ fit_rotation(centred @ projection, rng)
        jittered_centre = centre + rng.normal(
            0, _CENTRE_JITTER / np.sqrt(dimension), dimension
        )
        normals.append(planes)
        offsets.append(jittered_centre @ planes)
        new_diffs = (anchors @ planes > offsets[-1]) != (
            positives @ planes > offsets[-1]
        )
        bit_diffs = np.dstack([bit_diffs, new_diffs])

        while bit_diffs.shape[2] >= segment_bits:
            segment_diffs, bit_diffs = np.dsplit(bit_diffs, [segment_bits])
            recalled |= ~segment_diffs.any(2)
            num_segments += 1
            if (
                recalled.mean(1).min() >= recall
                and num_segments * segment_bits >= _MIN_CODE_BITS
            ):
                used_bits = slice(num_segments * segment_bits)
                return BinaryQuantiser(
                    np.hstack(normals)[:, used_bits],
                    np.hstack(offsets)[used_bits],
                    segment_bits,
                )
    raise ValueError(
        f"{num_segments} tables find only {recalled.mean(1).min():.1%} of the pairs"
    )


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a randomly initialised rotation by alternating binarisation and orthogonal Procrustes."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_ITERATIONS):
        signs = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation to resolve directions with no variance.
        u, _, vh = np.linalg.svd(points.T @ signs + 1e-6 * rotation)
        rotation = u @ vh
    return rotation


def sketch(vector: np.ndarray) -> tuple[bytes, float]:
    """Quantise the vector's direction to int8 and return the bytes and the angular error."""
    exact = vector.astype(np.float64)
    exact = exact / np.abs(exact).max() * 127
    rounded = np.rint(exact)
    cosine = exact @ rounded / np.sqrt((exact @ exact) * (rounded @ rounded))
    return rounded.astype(np.int8).tobytes(), float(np.arccos(min(cosine, 1)))


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale rows by powers of two so squares do not overflow or underflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _resize_and_normalise(vectors: Sequence[np.ndarray], dimension: int) -> np.ndarray:
    """Resize and L2-normalise vectors. Short ones are zero-padded; long ones wrap and sum."""
    rows = [
        (
            vector
            if len(vector) == dimension
            else np.bincount(np.arange(len(vector)) % dimension, vector, dimension)
        )
        for vector in vectors
    ]
    return _l2_normalise(rescale_rows(np.stack(rows)))


def _make_calibration_pairs(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor points and three sets of synthetic positives at exactly similarity ``cosine``.

    A sample of a large table contains very few pairs at that exact similarity. Each anchor is
    therefore rotated towards its nearest neighbour (found by brute force), towards another random
    point, and in a random direction.
    """
    indices = np.arange(_CALIBRATION_PAIRS) % len(points)
    anchors = points[indices]
    similarity = anchors @ points.T
    similarity[np.arange(_CALIBRATION_PAIRS), indices] = -np.inf
    others = (indices + rng.integers(1, max(2, len(points)), _CALIBRATION_PAIRS)) % len(
        points
    )
    targets = np.stack(
        [points[similarity.argmax(1)], points[others], rng.normal(size=anchors.shape)]
    )
    tangent = targets - anchors * (targets * anchors).sum(2, keepdims=True)
    # A parallel target has no orthogonal component, so fall back to the random direction.
    tangent = np.where(
        np.linalg.norm(tangent, axis=2, keepdims=True) > 1e-9, tangent, tangent[-1]
    )
    return anchors, _l2_normalise(
        cosine * anchors + np.sqrt(1 - cosine**2) * _l2_normalise(tangent)
    )
