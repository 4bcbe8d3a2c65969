"""Binary quantization of unit vectors for unbiased inner product estimates with known error bounds.

Implements RaBitQ (Gao and Long, 2024). Each vector is randomly rotated and reduced to its sign bits
plus a correction factor: the cosine between the vector and its sign vector. The other operand is
quantized to four bits per coordinate, using stochastic rounding to avoid bias.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

CODE_COLUMNS = "signs binary, factor float, levels binary, step float"

_MIDDLE_LEVEL = 7.5


def encode(unit_vectors: np.ndarray, seed: int) -> dict[str, pa.Array]:
    """Quantize a matrix of unit vectors into the `CODE_COLUMNS` arrays."""
    rotation, dither = _random_rotation_and_offsets(unit_vectors.shape[1], seed)
    rotated = unit_vectors @ rotation
    step = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
    levels = np.clip(rotated / step[:, None] + _MIDDLE_LEVEL + dither, 0, 15).astype(
        np.uint8
    )
    return {
        "signs": pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
        "factor": pa.array(
            np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]), pa.float32()
        ),
        "levels": pa.array(
            map(bytes, levels[:, ::2] << 4 | levels[:, 1::2]), pa.binary()
        ),
        "step": pa.array(step, pa.float32()),
    }


def estimates(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Estimate the pairwise inner products between two tables of quantized vectors."""
    signs = (
        np.unpackbits(_to_byte_matrix(left["signs"]), axis=1).astype(np.float32) * 2 - 1
    )
    packed = _to_byte_matrix(right["levels"])
    levels = (
        np.stack([packed >> 4, packed & 15], axis=2)
        .reshape(len(packed), -1)
        .astype(np.float32)
    )
    corrected = signs / (left["factor"].to_numpy()[:, None] * signs.shape[1] ** 0.5)
    return corrected @ ((levels - _MIDDLE_LEVEL) * right["step"].to_numpy()[:, None]).T


def standard_error_bounds(
    left: pa.Table, right: pa.Table, min_cosine: float
) -> np.ndarray:
    """Bound the standard error of each left vector's estimates, given a true value of at least `min_cosine`.

    Both error sources, sign quantization and rounding, have sub-Gaussian tails.
    """
    factor = left["factor"].to_numpy()
    n_bits = 8 * len(left["signs"][0].as_py())
    sign_variance = np.maximum(1 - factor**2, 0) * (1 - min_cosine**2) / (n_bits - 1)
    rounding_variance = (right["step"].to_numpy().max() / 2) ** 2
    return np.sqrt(sign_variance + rounding_variance) / factor


@lru_cache(maxsize=8)
def _random_rotation_and_offsets(
    dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation into a multiple of 64 dimensions, and a rounding offset per dimension."""
    rng = np.random.default_rng([seed, dimensions])
    n_bits = -(-dimensions // 64) * 64
    q, r = np.linalg.qr(rng.standard_normal((n_bits, dimensions)))
    return (q * np.sign(r.diagonal())).T, rng.random(n_bits)


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(len(column), -1)
