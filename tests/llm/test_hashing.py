import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm.hashing import mix, shingle_sets, words, hash_tokens
from salesloom.llm.key_filter import build_bloom_filter, probe_bloom_filter
from salesloom.llm.ragged import iter_text_chunks
from tests.llm.support import reference_shingles, plain_words

TEXTS = st.lists(
    st.none() | st.text("abAB É中😀1,.\n\u00a0\u2019\u3002", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = [row.tolist() for row in words(pa.array([None, *texts], pa.string())[1:])]
    reference = list(map(plain_words, texts))
    assert list(map(len, hashed)) == list(map(len, reference))
    pairs = set(zip(sum(hashed, []), sum(reference, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=40), max_size=5), st.integers(1, 5))
def test_shingle_set_overlaps_match_reference(texts, width):
    hashed = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a" * size for size in range(1, 41)
    ]
    assert len(set(words(pa.array(variants)).values)) == len(variants)


def test_hash_tokens_preserves_punctuation_and_case():
    upper_hashes, lower_hashes = hash_tokens(pa.array(["STOP!! now", "stop !! now"]))
    assert (upper_hashes == lower_hashes).tolist() == [False, True, True]


def test_chunking_does_not_split_or_drop_rows():
    batch = pa.record_batch({"text": ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in iter_text_chunks([batch, batch[:0]], 10)
    ]
    assert chunks == [["a" * 6, None, "b" * 6], ["c" * 50], ["", "d"]]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, absent_keys = np.split(mix(np.arange(1, 102_001, dtype=np.uint64)), [2_000])
    keys_df = spark.createDataFrame(pa.table({"key": keys.view(np.int64)}))
    large_filter, small_filter = (
        build_bloom_filter(keys_df, len(keys), max_bytes) for max_bytes in (1 << 20, 64)
    )
    assert (
        len(probe_bloom_filter(large_filter, keys))
        == len(probe_bloom_filter(small_filter, keys))
        == len(keys)
    )
    assert (
        len(probe_bloom_filter(large_filter, absent_keys)) < 20
        and len(small_filter) == 64
    )
