"""A bitmap of fixed size that tells which keys may occur in a table.

Filtering with it before a join keeps most rows out of the shuffle. Its size does not depend on the table: with many
more keys than bits it lets more rows through, and the join after it still decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap in bits, a power of two: 2 MB.
BITS = 1 << 24


def key_bitmap(df: DataFrame, key: str, bits: int = BITS) -> np.ndarray:
    """The bitmap of the 64-bit integers in ``key``, as ``bits / 64`` words. The driver gets at most that many rows."""
    place = F.pmod(F.col(key), F.lit(bits))
    words = (
        df.select((place / 64).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for each of ``keys`` (unsigned 64-bit) that was put in the bitmap, and for a few others."""
    place = keys & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0
