"""Row fingerprints: compare whole rows without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 62  # columns per NULL bitmask word


def null_masks(cols: Sequence[Column]) -> list[Column]:
    """NULL positions of ``cols`` packed into long words, one bit per column."""
    words = []
    for start in range(0, len(cols), _BITS):
        chunk = cols[start : start + _BITS]
        word = F.lit(0).cast("long")
        for bit, c in enumerate(chunk):
            word = word + F.when(c.isNull(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        words.append(word)
    return words or [F.lit(0).cast("long")]


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of all ``columns`` (two 64-bit xxHash values over different column orders).

    Spark's hash skips NULLs, so the NULL positions are hashed too; without
    them ``(NULL, 'a')`` and ``('a', NULL)`` would agree.  Distinct rows of one
    booking colliding in 128 bits is not a practical concern.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    masks = null_masks(cols)
    forward = F.xxhash64(*masks, *cols)
    backward = F.xxhash64(*reversed(cols), *masks, F.lit(0x5BD1E995))
    return F.struct(forward.alias("h1"), backward.alias("h2"))
