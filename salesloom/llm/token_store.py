"""Store token ids in binary files with random access to individual documents.

Each document is one zstandard frame. Short documents compress poorly on their own, so all frames share a
dictionary trained on serialized id arrays. A store is a folder containing:

- `dictionary`: the zstandard dictionary.
- `frames/00000.bin`, ...: a skippable frame with the dictionary's SHA-256, then the document frames, sorted
  by `doc_id` within and across files. A frame holds little-endian unsigned ids of 2 or 4 bytes.
- `index/`: Parquet with each document's `doc_id`, `start` (global token offset), `n_tokens`,
  and the `file`, `offset` and `length` of its frame.
- `manifest.json`: the dictionary and tokenizer hashes, the id width and the totals. It is written last.

Files are written atomically, and their names and contents depend only on their rows, so task retries are safe.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from salesloom import storage
from salesloom.errors import SourceError
from salesloom.llm.frames import (
    compute_range_boundaries,
    in_small_batches,
    select_keyed_texts,
    literal_table,
    choose_partition_count,
    deterministic_uniform,
)
from salesloom.llm.ragged import RaggedArray, slice_by_size, iter_text_chunks
from salesloom.llm.tokenizing import Encoder
from salesloom.sources.file_sink import resolve_file_system, whole_file
from salesloom.workspace import broadcast_if_small, stage

# The magic number of a zstandard frame that decoders skip.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50

# Maximum text size for dictionary training; longer texts gain little from a dictionary.
_SHORT_TEXT_BYTES = 4096

_IDS_PER_READ = 1 << 20

# Represents a null `doc_id` in file boundaries, so that nulls sort first.
_NULL_ID_SENTINEL = -(1 << 63)


def _file_name(file_id: int) -> str:
    return f"frames/{file_id:05d}.bin"


def _file_header(dictionary: bytes) -> bytes:
    return struct.pack(
        "<II32s", _SKIPPABLE_FRAME_MAGIC, 32, hashlib.sha256(dictionary).digest()
    )


def _serialize(
    encoder: Encoder, texts: pa.Array, end_id: int, id_bytes: int
) -> list[bytes]:
    ids = encoder.encode(texts)
    end_token = end_id.to_bytes(id_bytes, "little")
    return [
        row.tobytes() + end_token
        for row in RaggedArray(ids.values.astype(f"<u{id_bytes}"), ids.offsets)
    ]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:size]


def _compute_file_boundaries(
    texts: DataFrame, num_rows: int, docs_per_file: int
) -> np.ndarray:
    """Return the starting id of each file after the first. Ids with over `docs_per_file` rows start several files."""
    ids = texts.select(coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"))
    hot_id_counts = dict(
        ids.groupBy("doc_id").count().where(col("count") > docs_per_file).collect()
    )
    num_remaining = num_rows - sum(hot_id_counts.values())
    boundaries = compute_range_boundaries(
        ids,
        "doc_id",
        num_remaining,
        choose_partition_count(texts.sparkSession, num_remaining, 1_000, docs_per_file),
    )
    hot_boundaries = [
        doc_id
        for doc_id, count in hot_id_counts.items()
        for _ in range(0, count, docs_per_file)
    ]
    return np.sort(np.array(boundaries + hot_boundaries, np.int64))


def _assign_files(chunk: pa.RecordBatch, boundaries: np.ndarray) -> np.ndarray:
    """Return each row's file number. Rows whose id starts several files are distributed by text hash."""
    ids = chunk["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    left, right = (np.searchsorted(boundaries, ids, side) for side in ("left", "right"))
    return (right - chunk["text_hash"].to_numpy() % np.maximum(right - left, 1)).astype(
        np.int32
    )


def _compress(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    id_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer_json, dictionary, boundaries = shared.value
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    encoder = None
    for chunk in iter_text_chunks(batches):
        encoder = encoder or Encoder(tokenizer_json)
        arrays = _serialize(encoder, chunk["text"], end_id, id_bytes)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": pa.array(
                    [len(array) // id_bytes for array in arrays], pa.int64()
                ),
                "file": _assign_files(chunk, boundaries),
                "frame": pa.array(map(compressor.compress, arrays), pa.binary()),
            }
        )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames to one file and yield its index entries, with `start` relative to the file."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    byte_offset, token_offset = len(header), 0
    with whole_file(
        folder, _file_name(first_batch["file"][0].as_py()), work_folder="frames"
    ) as sink:
        sink.write(header)
        for batch in chain([first_batch], batches):
            frames, token_counts = (
                RaggedArray.of_bytes(batch["frame"]),
                batch["n_tokens"].to_numpy(),
            )
            sink.write(frames.values)
            yield (
                batch.drop_columns(["frame"])
                .append_column("offset", pa.array(byte_offset + frames.offsets[:-1]))
                .append_column("length", pa.array(frames.sizes))
                .append_column(
                    "start",
                    pa.array(token_offset + np.cumsum(token_counts) - token_counts),
                )
            )
            byte_offset, token_offset = (
                byte_offset + len(frames.values),
                token_offset + token_counts.sum(),
            )


def _split_contiguous_reads(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into size-bounded batches whose frames are contiguous within one file."""
    file, offset, length = (
        index[name].to_numpy() for name in ("file", "offset", "length")
    )
    gaps = (
        np.flatnonzero((file[1:] != file[:-1]) | (offset[1:] != (offset + length)[:-1]))
        + 1
    )
    for start, end in pairwise([0, *gaps.tolist(), len(index)]):
        contiguous = index[start:end]
        yield from (
            contiguous[row_slice]
            for row_slice in slice_by_size(
                contiguous["n_tokens"].to_numpy(), _IDS_PER_READ
            )
        )


def _read_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    id_bytes: int,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(folder)
    header = _file_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for rows in chain.from_iterable(map(_split_contiguous_reads, batches)):
        name, offsets = _file_name(rows["file"][0].as_py()), list(
            accumulate(rows["length"].to_pylist(), initial=0)
        )
        with fs.open_input_file(f"{root}/{name}") as source:
            if source.read_at(len(header), 0) != header:
                raise SourceError(
                    f"{name} in {folder} was compressed with another dictionary"
                )
            frames = source.read_at(offsets[-1], rows["offset"][0].as_py())
        arrays = [
            np.frombuffer(decompressor.decompress(frames[start:end]), f"<u{id_bytes}")
            for start, end in pairwise(offsets)
        ]
        if packed:
            ids = pa.array(
                [array.astype("<u4").tobytes() for array in arrays], pa.binary()
            )
        else:
            ids = pa.array(
                [array.astype(np.int32) for array in arrays], pa.list_(pa.int32())
            )
        yield rows.select(["doc_id", "start"]).append_column("ids", ids)


@dataclass(frozen=True)
class TokenStore:
    """A reader for a complete token store at the fully qualified path `folder`."""

    spark: SparkSession
    folder: str
    manifest: dict
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a store. Raises `SourceError` if it is incomplete or its dictionary does not match the manifest."""
        folder = storage.qualify_path(spark, folder)
        manifest = json.loads(
            storage.read_text(spark, f"{folder}/manifest.json") or "null"
        )
        if manifest is None:
            raise SourceError(f"{folder} is not a finished token store")
        fs, root = resolve_file_system(folder)
        with fs.open_input_file(f"{root}/dictionary") as source:
            dictionary = source.read()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise SourceError(
                f"the dictionary in {folder} is not the one that its frames were compressed with"
            )
        return cls(spark, folder, manifest, dictionary)

    @property
    def index(self) -> DataFrame:
        """The index mapping each document to the location of its frame."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start` and `ids` for index rows matching `where`, reading only their frames.

        `ids` is an integer array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
        """
        entries = self.index.where(where).repartitionById(
            self.manifest["files"], "file"
        )
        id_bytes = self.manifest["id_bytes"]
        read_partition = partial(
            _read_frames,
            folder=self.folder,
            dictionary=self.dictionary,
            id_bytes=id_bytes,
            packed=packed,
        )
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return entries.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, schema
        )


def _sample_short_texts(texts: DataFrame, num_rows: int, max_samples: int) -> pa.Array:
    """Sample up to `max_samples` short texts by hash from across the corpus, without truncating them."""
    sample_key = deterministic_uniform("dictionary", 0, "text")
    short_texts = texts.where(
        (octet_length("text") <= _SHORT_TEXT_BYTES)
        & (sample_key < 4 * max_samples / max(num_rows, 1))
    )
    sample = (
        short_texts.select("text").distinct().orderBy(sample_key).limit(max_samples)
    )
    return pa.array([row.text for row in sample.collect()], pa.string())


def _write_index(entries: DataFrame, folder: str) -> int:
    """Convert `start` to a global token offset, write the index and return the total token count."""
    token_counts = sorted(entries.groupBy("file").sum("n_tokens").collect())
    token_offsets = list(accumulate((count for _, count in token_counts), initial=0))
    files = literal_table(
        entries.sparkSession,
        zip((file for file, _ in token_counts), token_offsets),
        "file int, before long",
    )
    index = entries.join(broadcast_if_small(files, len(token_counts)), "file")
    index.selectExpr(
        "doc_id", "before + start AS start", "n_tokens", "file", "offset", "length"
    ).write.parquet(folder)
    return token_offsets[-1]


@in_small_batches
def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    docs_per_file: int = 100_000,
    sample_docs: int = 2_000,
    dictionary_bytes: int = 1 << 16,
    level: int = 3,
) -> TokenStore:
    """Tokenize each full text with a `tokenizers` JSON file, append `end_id`, and write a store to a new `folder`.

    The tokenizer adds no special tokens, but any that appear literally in a text are encoded as their ids. The
    dictionary is trained on at most `sample_docs` texts. Only the compressed frames are shuffled, once.

    Null texts are treated as empty and contain only the end id. Every row is stored, including duplicates. Null
    ids sort first, and rows with the same id are ordered deterministically by content. An id with more than
    `docs_per_file` rows is split across several files by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    if storage.list_dir(spark, folder):
        raise SourceError(
            f"{folder} is not empty; a token store needs a folder of its own"
        )
    folder = storage.qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    id_bytes = 2 if max(encoder.highest_id, end_id) < 1 << 16 else 4

    texts = select_keyed_texts(docs)
    num_rows = texts.count()
    dictionary = _train_dictionary(
        _serialize(
            encoder, _sample_short_texts(texts, num_rows, sample_docs), end_id, id_bytes
        ),
        dictionary_bytes,
    )
    with whole_file(folder, "dictionary", work_folder="frames") as sink:
        sink.write(dictionary)

    boundaries = _compute_file_boundaries(texts, num_rows, docs_per_file)
    broadcast_state = spark.sparkContext.broadcast(
        (tokenizer_json, dictionary, boundaries)
    )
    frames = texts.mapInArrow(
        partial(
            _compress,
            shared=broadcast_state,
            end_id=end_id,
            id_bytes=id_bytes,
            level=level,
        ),
        "doc_id long, n_tokens long, file int, frame binary",
    )
    ordered = frames.repartitionById(len(boundaries) + 1, "file").sortWithinPartitions(
        "doc_id", "frame"
    )
    entries = ordered.mapInArrow(
        partial(_write_file, folder=folder, header=_file_header(dictionary)),
        "doc_id long, n_tokens long, file int, offset long, length long, start long",
    )
    manifest = {
        "documents": num_rows,
        "tokens": _write_index(stage(entries), f"{folder}/index"),
        "files": len(boundaries) + 1,
        "id_bytes": id_bytes,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    storage.write_text(spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2))
    return TokenStore.open(spark, folder)
