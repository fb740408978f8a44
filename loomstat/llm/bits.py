"""A filter of fixed size for 64-bit values, small enough to send to every task.

It never rejects a value that was put in.  The more values it holds, the more
others it lets pass, so whoever uses it must be able to bear those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

BITS = 22


def value_filter(values: DataFrame) -> np.ndarray:
    """The filter of the values in the only column of `values`: at most 65,536 words of 64 bits, 512 KB."""
    bit = F.col(values.columns[0]).bitwiseAND((1 << BITS) - 1)
    words = values.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(63).cast("int").alias("bit"))
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    for row in words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect():
        bits[row["word"]] = row["bits"] & (2**64 - 1)
    return bits


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value whether it may have been put in."""
    bit = values.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return ((bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)).astype(bool)
