"""Cosine similarity estimation via 1-bit quantisation, based on RaBitQ (Gao and Long, 2024).

A unit vector is randomly rotated and stored as its sign bits. Its correction factor is the cosine
similarity between the vector and that binary code. Dividing the code's inner product with another
vector by this factor gives an unbiased estimate of their similarity, with a known error bound.

The other vector is represented as a probe (the quantised query): each component is quantised to
int8 with stochastic rounding, which keeps the estimate unbiased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rentlens.llm.arrays import hash_combine

# Low-dimensional vectors are rotated into a higher-dimensional space to tighten the error bound.
_MIN_BITS = 256
_PROBE_LEVELS = 127


def code_bits(dimensions: int) -> int:
    """Return the code length in bits: a multiple of 64, and at least `_MIN_BITS`."""
    return max(_MIN_BITS, -(-dimensions // 64) * 64)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniformly random `dimensions` x `code_bits` matrix with orthonormal rows."""
    normal = np.random.default_rng([seed, dimensions]).standard_normal
    q, r = np.linalg.qr(normal((code_bits(dimensions), dimensions)))
    return (q * np.sign(np.diag(r))).T


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, without overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Codes:
    """Quantised vectors: sign bits, correction factors, int8 probes and probe step sizes."""

    signs: np.ndarray
    factors: np.ndarray
    probes: np.ndarray
    steps: np.ndarray

    SPARK_TYPE = "struct<signs: binary, factor: double, probe: binary, step: double>"

    @classmethod
    def encode(cls, vectors: np.ndarray, rotation: np.ndarray) -> "Codes":
        """Quantise equal-length vectors. Each code is independent of the other rows."""
        normalized = l2_normalize(vectors)
        rotated = normalized @ rotation
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(rotation.shape[1])
        steps = np.abs(normalized).max(axis=1) / _PROBE_LEVELS
        dither = (
            hash_combine(normalized.view(np.uint64), np.arange(normalized.shape[1]))
            / 2.0**64
        )
        levels = np.floor(normalized / steps[:, None] + dither).clip(
            -_PROBE_LEVELS, _PROBE_LEVELS
        )
        return cls(rotated > 0, factors, levels.astype(np.int8), steps)

    @classmethod
    def of_arrow(cls, struct_array: pa.StructArray) -> "Codes":
        """Deserialise equal-length codes from a `SPARK_TYPE` column."""
        signs, factors, probes, steps = struct_array.flatten()
        signs = np.unpackbits(_to_byte_matrix(signs), axis=1).view(bool)
        return cls(
            signs,
            factors.to_numpy(),
            _to_byte_matrix(probes).view(np.int8),
            steps.to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        """Serialise the codes to a `SPARK_TYPE` column."""
        signs = list(map(bytes, np.packbits(self.signs, axis=1)))
        columns = signs, self.factors, list(map(bytes, self.probes)), self.steps
        return pa.StructArray.from_arrays(columns, ["signs", "factor", "probe", "step"])

    def estimates(self, rotation: np.ndarray) -> np.ndarray:
        """Estimate pairwise cosine similarities; entry (i, j) compares code i with probe j."""
        scales = 1 / (self.factors * np.sqrt(rotation.shape[1]))
        decoded = ((2.0 * self.signs - 1) * scales[:, None]) @ rotation.T
        return decoded.astype(np.float32) @ (
            self.probes * self.steps[:, None]
        ).T.astype(np.float32)

    def error_bounds(self, min_cosine: float, sigmas: float) -> np.ndarray:
        """Return error bounds for `estimates`, valid for pairs with similarity >= `min_cosine`.

        Each bound is exceeded with probability at most exp(-sigmas ** 2 / 2) on either side.
        """
        code_variance = (
            (1 - min_cosine**2) * (1 - self.factors**2) / (self.signs.shape[1] - 1)
        )
        probe_variance = self.steps**2 / 4
        return (
            sigmas
            * np.sqrt(code_variance[:, None] + probe_variance)
            / self.factors[:, None]
        )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )
