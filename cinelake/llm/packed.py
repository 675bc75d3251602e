"""Columns of 64-bit numbers as compact binary values, for rows that carry many of them."""

from __future__ import annotations

import numpy as np


def parts_of(hashed: np.ndarray, parts: int) -> np.ndarray:
    """One of ``parts`` partitions for each hash; it rises with the hash."""
    return ((hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed(values: np.ndarray, size: int = 8) -> bytes:
    """The low ``size`` bytes of each value, byte by byte of all values, which compresses well when sorted."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpacked(data: bytes, size: int = 8) -> np.ndarray:
    """The values that ``packed`` has stored, as unsigned numbers."""
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel().astype(np.uint64)
