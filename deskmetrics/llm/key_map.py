"""Which rows may have a partner in another table, without moving any of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A map takes 16 bits for each key, and never more than 16 MB.
BITS_PER_KEY = 16
LEAST_BITS = 1 << 20
MOST_BITS = 1 << 27


@dataclass
class KeyMap:
    """A bit map of the hashes of keys that every task gets.

    A key that was put in is always found; of the others, one in 16 or fewer is
    too, and more once the keys outnumber what the largest map is made for.
    """

    bits: int
    words: Broadcast[np.ndarray]

    def slot(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.bits))

    def holds(self, slots: np.ndarray) -> np.ndarray:
        return (self.words.value[slots // 32] >> (slots % 32).astype(np.uint32)) & np.uint32(1) == 1


def map_keys(keys: DataFrame, name: str) -> KeyMap:
    """The map of the values in column ``name``."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length()))
    slot = F.pmod(F.xxhash64(name), F.lit(bits))
    found = (
        keys.select(slot.alias("slot"))
        .groupBy(F.expr("slot DIV 32").alias("at"))
        .agg(F.bit_or(F.expr("1L << int(slot % 32)")).alias("bits"))
        .toPandas()
    )
    words = np.zeros(bits // 32, np.uint32)
    words[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return KeyMap(bits, keys.sparkSession.sparkContext.broadcast(words))
