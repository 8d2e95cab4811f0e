"""Vectorized 64-bit hashing of words and word n-grams over the bytes of a batch of texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesloom.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges

_SPACE, _LETTER, _MARK = 0, 1, 2
_BYTE_CLASSES = bytes(
    _SPACE if code <= 32 else _LETTER if code > 127 or chr(code).isalnum() else _MARK
    for code in range(256)
)

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permutation_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers. Each defines a pseudorandom permutation of hashes under wrapping multiplication."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64) | np.uint64(
        1
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte as space, letter or punctuation.

    Outside ASCII, only U+0080-00BF, U+2000-203F and U+3000-303F count as punctuation.
    """
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    two_byte_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    classes[
        np.concatenate(
            (
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            )
        )
    ] = _MARK
    return classes


def _hash_runs(text: RaggedArray, classes: np.ndarray) -> RaggedArray:
    """Hash each run of bytes of the same class, skipping spaces. Runs are read eight bytes at a time."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    lengths = np.diff(boundaries)[token_runs]

    padded = np.concatenate((text.values, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(classes) + 1, "<u8", padded, strides=(1,))
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_runs = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_runs] - 1) // 8
    run_idx = np.repeat(long_runs, extra_block_counts)
    byte_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[starts[run_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[run_idx] - byte_offsets, 8)]
    )
    hashes[long_runs] += RaggedArray(
        mix(blocks + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
        sizes_to_offsets(extra_block_counts),
    ).sums()
    return RaggedArray(hashes, np.searchsorted(starts, text.offsets))


def words(texts: pa.Array) -> RaggedArray:
    """Hash each text's lowercased words (runs of letters and digits), ignoring punctuation and whitespace."""
    text = RaggedArray.of_bytes(pc.utf8_lower(texts))
    return _hash_runs(text, _classify_bytes(text.values) == _LETTER)


def hash_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and punctuation runs, preserving case."""
    text = RaggedArray.of_bytes(texts)
    return _hash_runs(text, _classify_bytes(text.values))


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text shorter than `width` words yields one shingle, and a text without words yields none.
    """
    word_hashes = words(texts)
    starts = word_hashes.offsets[:-1] + np.arange(len(word_hashes)) * (width - 1)
    padded = np.zeros(
        len(word_hashes.values) + (len(word_hashes) + 1) * (width - 1), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.sizes)] = word_hashes.values

    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO_64
            + padded[offset : offset + len(window_hashes)]
        )
    counts = np.maximum(word_hashes.sizes - width + 1, word_hashes.sizes > 0)
    return RaggedArray(
        mix(window_hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    ).distinct()


def trials_needed(hit_probability: float, recall: float) -> int:
    """Return the number of independent trials needed to get at least one hit with probability `recall`."""
    return (
        1
        if hit_probability >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-hit_probability))
    )
