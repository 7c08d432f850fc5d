"""A filter of fixed size that tells tasks which hashes are worth a row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has two to the power of this many bits: 2 MB.
FILTER_BITS = 24


def key_filter(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for unsigned 64-bit hashes that all in column `key` pass, and few others.

    More keys let more others pass, but the filter stays as large as it is.
    """
    places = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("bit"))
    parts = places.groupBy(F.expr("bit div 32").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 32)))").alias("bits"))
    bits = np.zeros(1 << FILTER_BITS - 5, dtype="<u4")
    for at, found in parts.collect():  # at most as many rows as `bits` has
        bits[at] = found
    shared = keys.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool))
    return lambda hashes: shared.value[hashes >> np.uint64(64 - FILTER_BITS)]
