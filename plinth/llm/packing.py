"""Arrays of numbers as compact binary values that pass through shuffles and files."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte plane by byte plane, so that high bytes that repeat cost nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(blob: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    size, width = int.from_bytes(blob[:8], "little"), np.dtype(dtype).itemsize
    if not size:
        return np.zeros(0, dtype=dtype)
    planes = pa.decompress(blob[8:], decompressed_size=size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(dtype).ravel()
