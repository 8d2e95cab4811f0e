"""Batch text encoding with the `tokenizers` library, caching token ids per distinct word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from salesloom.llm.ragged import RaggedArray, sizes_to_offsets

# A task stops caching new words once its cached words reach this size.
_MAX_CACHE_BYTES = 8 << 20

_WORDS_PER_CALL = 1024

# UTF-8 lead bytes of possible whitespace characters, other than ASCII control characters and the space.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where a space followed by non-whitespace always starts a token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    With plain byte-level BPE, texts are split into words and only uncached words are encoded.
    Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_words(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._word_ids = RaggedArray(np.empty(0, np.uint32), np.zeros(1, np.int64))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > 32
        self._opens_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False

    @property
    def highest_id(self) -> int:
        """The highest token id in the vocabulary."""
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if not self._by_word:
            return self._encode_whole(texts)
        text_bytes = RaggedArray.of_bytes(texts)
        boundaries = self._word_starts(text_bytes)
        boundaries[text_bytes.offsets] = True
        boundaries = np.flatnonzero(boundaries)

        words = _to_string_array(text_bytes.values, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        """Return token ids for distinct `words`. The hash table is built on `words`, as the cache is much larger."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        cached_ids = self._word_ids
        new_ids = self._encode_words(uncached_words)
        values = np.concatenate((cached_ids.values, new_ids.values))
        all_ids = RaggedArray(
            values,
            np.concatenate(
                (cached_ids.offsets[:-1], len(cached_ids.values) + new_ids.offsets)
            ),
        )
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _word_starts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, marking where a token starts after any prefix."""
        starts = np.zeros(len(text_bytes.values) + 1, bool)
        starts[:-2] = (text_bytes.values[:-1] == 32) & self._opens_word[
            text_bytes.values[1:]
        ]
        starts[text_bytes.offsets[1:] - 1] = False
        return starts

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            sizes_to_offsets(list(map(len, ids))),
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in concatenated chunks, then split the ids by word using each token's byte length."""
        word_bytes = RaggedArray.of_bytes(words)
        is_chunk_start = ~self._word_starts(word_bytes)[word_bytes.offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids = self._encode_whole(
            _to_string_array(word_bytes.values, word_bytes.offsets[is_chunk_start])
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), word_bytes.offsets
            ),
        )
