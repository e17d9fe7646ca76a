"""A filter of bounded size that tells which hashes are certainly not in a table.

It can be sent to all tasks however large the table is: a larger table than the filter has room for
only lets more strangers pass, so whoever uses it checks exactly afterwards. Spark builds it in
pieces of 4 KB, and only those pieces come to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A piece holds 2^15 bits; a filter has 1 to 2^13 of them, 32 MB at most.
PIECE, LEAST, MOST = 15, 15, 28


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes (uint64) whose every bit depends on all bits of the given ones."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


@dataclass(frozen=True)
class BitFilter:
    """``probes`` bits for each hash, within 2^``size`` bits that all tasks share."""

    bits: Broadcast
    size: int
    probes: int

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash (uint64) is certainly not in the table."""
        bits = self.bits.value
        left = np.arange(len(hashes))
        for i in range(self.probes):
            some = hashes[left]
            place = (some + np.uint64(i) * (some >> np.uint64(64 - self.size))) & np.uint64((1 << self.size) - 1)
            left = left[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        found = np.zeros(len(hashes), bool)
        found[left] = True
        return found


def build_filter(spark: SparkSession, hashes: DataFrame, room: int = 16, probes: int = 2) -> BitFilter:
    """A filter of the one column (long) of ``hashes``, with ``room`` bits a row as long as they fit.

    Of other hashes, about (``probes`` / ``room``) ^ ``probes`` pass at most while there is that room. The
    hashes must be well mixed: their first and last bits are used as they are.
    """
    size = min(max((room * hashes.count()).bit_length(), LEAST), MOST)
    (name,) = hashes.columns
    mask = F.lit((1 << size) - 1)
    low, step = F.col(name).bitwiseAND(mask), F.shiftrightunsigned(name, 64 - size)
    places = F.array(*((low + F.lit(i) * step).bitwiseAND(mask) for i in range(probes)))
    pieces = (
        hashes.select(F.explode(places).alias("place"))
        .groupBy(F.shiftright("place", PIECE).alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit((1 << PIECE) - 1))).alias("bits"))
    )
    bits = np.zeros(1 << (size - 3), np.uint8)
    width = 1 << (PIECE - 3)
    for piece, content in pieces.toLocalIterator():
        bits[piece * width : (piece + 1) * width] = np.frombuffer(content, np.uint8)
    return BitFilter(spark.sparkContext.broadcast(bits), size, probes)
