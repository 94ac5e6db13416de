"""A table of bits that tells which 64-bit keys may be in a set of any size.

It takes 16 MB whatever it holds.  It never turns away a key of the set; the more
keys there are, the more others it lets pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 27


def key_table(keys: DataFrame) -> np.ndarray:
    """The table of the column ``key``, put together in Spark; only the table comes to the driver."""
    place = F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in rows.toArrow().to_pylist():
        bits = np.frombuffer(row["bits"], np.uint8)
        table[(row["block"] - 1) * len(bits) :][: len(bits)] = bits
    return table


def holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks the keys that may be in the set."""
    place = keys & np.uint64(TABLE_BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
