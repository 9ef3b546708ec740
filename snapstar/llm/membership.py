"""A set of hashes as bits of bounded size, to keep rows out of a shuffle.

Every hash of the set passes. Another one passes by chance, more often the fuller
the bits are, so a caller counts or joins exactly what passed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each hash, and the largest size (32 MB).
BITS_EACH = 16
MOST_BITS = 1 << 28


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """The 64-bit hashes of a one-column table as bits, packed into bytes; at most MOST_BITS of them."""
    bits = min(MOST_BITS, max(1 << 15, 1 << (hashes.count() * BITS_EACH).bit_length()))
    # The bitmap functions count bits and blocks from 1.
    bit = (F.shiftrightunsigned(hashes.columns[0], 20).bitwiseAND(F.lit(bits - 1)) + 1).alias("bit")
    blocks = hashes.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    packed = np.zeros(bits // 8, np.uint8)
    for block, data in blocks.select("block", "bits").toLocalIterator():
        start = (block - 1) * len(data)
        packed[start : start + len(data)] = np.frombuffer(data, np.uint8)
    return packed


def may_hold(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; False is certain."""
    bit = (hashes >> np.uint64(20)) & np.uint64(8 * len(packed) - 1)
    return ((packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
