import math
import random

import numpy as np
from pyspark.sql.functions import avg, col, log

from salesloom.llm.frames import deterministic_uniform
from salesloom.llm.jobs import read_corpus_table
from salesloom.llm.quality import drop_low_quality, resample_by_quality
from tests.llm.support import DOCS_SCHEMA, documents, random_words
from tests.support import assert_same_rows, rows, read_table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_corpus():
    """Generate 60 texts from a small vocabulary, adding punctuation noise to every third text."""
    rng = random.Random(1)
    vocabulary = random_words(1, 20)
    return [
        (" " if doc_id % 3 else " ### ").join(rng.choices(vocabulary, k=120))
        for doc_id in range(60)
    ]


def test_selection_matches_held_out_labels(spark, large_tables):
    docs, labels = (
        read_corpus_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    keep_by_id = dict(
        rows(
            resample_by_quality(docs, labels.where("doc_id % 2 = 0")).select(
                "doc_id", "keep"
            )
        )
    )
    held_out = [
        (doc_id, quality)
        for doc_id, quality, _ in read_table_rows(large_tables, "labels")
        if doc_id % 2
    ]
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, quality in held_out if quality]) > 0.99
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, quality in held_out if not quality])
        < 0.03
    )


def test_selects_top_k_keys_regardless_of_partitioning(spark):
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(30) if doc_id % 3], LABELS_SCHEMA
    )
    input_dfs = [
        documents(spark, make_synthetic_corpus(), partitions) for partitions in (1, 4)
    ]
    first, second = (
        resample_by_quality(docs, labels, k=17).collect() for docs in input_dfs
    )
    assert sorted(first) == sorted(second)
    ranked = sorted(first, key=lambda row: -row.key)
    assert [(row.rank, row.keep) for row in ranked] == [
        (rank, rank <= 17) for rank in range(1, 61)
    ]
    assert all(row.doc_id % 3 and row.key != row.log_weight for row in ranked[:40])


def test_gumbel_sampling_is_proportional_to_weights(spark):
    noise_a, noise_b = (
        -log(-log(deterministic_uniform("gumbel", 0, col("id") * 2 + offset)))
        for offset in (0, 1)
    )
    selection_rate = (
        spark.range(20_000)
        .agg(avg((noise_a + math.log(3) > noise_b).cast("int")))
        .first()[0]
    )
    assert abs(selection_rate - 0.75) < 0.01


def test_edge_case_rows_and_labels(spark):
    texts = make_synthetic_corpus()
    high_quality = [
        (doc_id, text, doc_id) for doc_id, text in enumerate(texts) if doc_id % 3
    ]
    high_quality += [
        high_quality[0],
        (None, texts[1], None),
        (61, " ".join([texts[2]] * 5), 0),
    ]
    low_quality = [
        (doc_id, text, doc_id) for doc_id, text in enumerate(texts) if doc_id % 3 == 0
    ]
    low_quality += [
        (None, "### " * 500, 0),
        (61, "### " * 500, 0),
        (62, None, 0),
        (63, " \n", 0),
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (1, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    docs = spark.createDataFrame(
        high_quality + low_quality, f"{DOCS_SCHEMA}, keep long"
    )
    actual = drop_low_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_same_rows(actual, high_quality)


def test_keeps_all_non_empty_texts_without_positive_labels(spark):
    docs = documents(spark, ["one text", "another", None])
    assert_same_rows(
        drop_low_quality(docs, spark.createDataFrame([(0, 0)], LABELS_SCHEMA)),
        [(0, "one text"), (1, "another")],
    )
