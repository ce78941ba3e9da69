"""Membership filters of a fixed size, small enough for every task to hold one.

A filter never misses a value that was put in. It also passes a few others, so what
passes is checked exactly afterwards; a fuller filter passes more but loses none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB; with 1,000,000 values in it, it passes about one foreign value in 1,100.
BITS = 1 << 26
_SHIFTS = (0, 32)


def bitmap_of(values: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of 64-bit hashes.

    Spark joins the bits of each 64-bit word, so at most ``BITS / 64`` rows reach the
    driver however many values there are.
    """
    bits = [F.shiftright(column, n).bitwiseAND(BITS - 1) for n in _SHIFTS]
    rows = (values.select(F.explode(F.array(*bits)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow())
    out = np.zeros(BITS // 64, dtype="<i8")
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint8)


def in_bitmap(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be in the filter."""
    found = np.ones(values.shape, dtype=bool)
    for shift in _SHIFTS:
        bit = ((values >> np.uint64(shift)) & np.uint64(BITS - 1)).astype(np.int64)
        found &= (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
    return found
