"""A Bloom filter of fixed size, filled by a Spark aggregate.

The filter answers "maybe" for every key put in and, while it isn't too full,
"no" for nearly all others. Its size is set beforehand and doesn't depend on the
data, so it can be broadcast. More keys only make more false "maybe" answers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBES = 3


def filled(keys: DataFrame, log2_bits: int = 27) -> bytes:
    """A filter of ``2**log2_bits`` bits (16 MB unless said otherwise) that holds
    every value of the only column, well-mixed 64-bit hashes."""
    key = F.col(keys.columns[0])
    places = F.array(*(F.shiftrightunsigned(key, 18 * i).bitwiseAND(F.lit((1 << log2_bits) - 1)) for i in range(PROBES)))
    words = (
        keys.select(F.explode(places).alias("place"))
        .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (log2_bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.tobytes()


def maybe_in(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been put in."""
    words = np.frombuffer(filter_, np.uint64)
    mask = np.uint64(len(words) * 64 - 1)
    found = np.ones(len(keys), bool)
    for i in range(PROBES):
        place = keys >> np.uint64(18 * i) & mask
        found &= (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
