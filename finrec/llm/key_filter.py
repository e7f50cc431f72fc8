"""A test for membership that fits into every task, however many keys there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyFilter:
    """A bit map of 64-bit keys that passes all of them and few others."""

    def __init__(self, keys: DataFrame, bits: int):
        """``keys`` has one column ``key``; the map has ``2 ** bits`` bits and as many bytes go to Spark's driver at most."""
        slot = F.shiftrightunsigned("key", 64 - bits)
        cells = keys.select(F.shiftright(slot, 6).alias("cell"), slot.bitwiseAND(63).cast("int").alias("bit"))
        found = cells.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        self.bits = bits
        self.cells = np.zeros(1 << (bits - 6), np.uint64)
        self.cells[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - self.bits)
        return (self.cells[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
