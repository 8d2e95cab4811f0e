"""A size-bounded Bloom filter, built with Spark and probed in tasks to drop non-matching rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

_NUM_PROBES = 4
_BITS_PER_KEY = 64
_STEP_SHIFT = 27


def build_bloom_filter(keys: DataFrame, num_keys: int, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter from about `num_keys` hashes in the `key` column.

    Reaching the `max_bytes` limit only increases the false positive rate.
    """
    num_bits = 1 << min(
        (max(num_keys, 1024) * _BITS_PER_KEY).bit_length(),
        (8 * max(max_bytes, 8)).bit_length() - 1,
    )
    start = f"(key & {num_bits - 1})"
    step = f"(shiftrightunsigned(key, {_STEP_SHIFT}) & {num_bits - 1})"
    positions = keys.select(
        explode(
            array(
                *(
                    expr(f"({start} + {n} * {step}) % {num_bits}")
                    for n in range(_NUM_PROBES)
                )
            )
        )
    )
    nonzero_words = (
        positions.groupBy(expr("col DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(col % 64)))"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, "<i8")
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint8)


def probe_bloom_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned `keys` that may be in the filter. There are no false negatives."""

    def is_set(hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.int64) & (8 * len(bitmap) - 1)
        return (bitmap[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1 == 1

    candidates = np.flatnonzero(is_set(keys))
    for probe in range(1, _NUM_PROBES):
        candidates = candidates[
            is_set(
                keys[candidates]
                + np.uint64(probe) * (keys[candidates] >> np.uint64(_STEP_SHIFT))
            )
        ]
    return candidates
