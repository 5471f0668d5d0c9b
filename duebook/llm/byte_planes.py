"""Small storage of many whole numbers.

The upper bytes of neighbouring numbers are much alike, so each byte of the numbers is kept
apart from the others before all are compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(numbers: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers of type ``kind`` that were packed."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(-1)
