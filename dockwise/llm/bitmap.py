"""A bitmap of fixed size that says which 64-bit codes can be in a set.

Used to drop most codes before a shuffle.  A set bit may belong to another
code, so what passes is still joined or counted exactly; a clear bit is sure.
The size bounds what is sent to the driver and the tasks, however large the
set is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

SLICE_BITS = 32768  # bits per row of Spark's bitmap aggregation


def bitmap_of(codes: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bitmap of ``2**bits`` bits over the low bits of a BIGINT column; at most ``2**bits / 8`` bytes arrive."""
    rows = (
        codes.selectExpr(f"{column} & {(1 << bits) - 1}L AS bit")
        .selectExpr("bit DIV 32768 AS slice", "bit % 32768 AS place")
        .groupBy("slice")
        .agg({"place": "bitmap_construct_agg"})
        .toDF("slice", "map")
    )
    out = np.zeros((max(1, (1 << bits) // SLICE_BITS), SLICE_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["map"], np.uint8)
    return out.reshape(-1)


def may_hold(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code's bit is set."""
    place = codes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
