"""Ragged arrays stored as flat values and offsets, for vectorized NumPy operations on whole batches of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list column, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the UTF-8 bytes of each text. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at `indices`, in that order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean `mask`, preserving the number of rows."""
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, computed independently of the other rows."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list column, reinterpreting uint64 hashes as signed longs for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is less than `limit`."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about `chunk_bytes` of `text` to bound task memory. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, chunk_bytes))
        # Python workers are reused across tasks and would otherwise hold their peak memory on the executor.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Convert a stream of narrow rows to Arrow record batches."""
    rows = iter(rows)
    while batch := list(islice(rows, batch_rows)):
        yield pa.record_batch(list(zip(*batch)), schema=schema)
