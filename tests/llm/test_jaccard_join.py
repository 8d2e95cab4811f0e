from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from salesloom.llm import crowds, tiles
from salesloom.llm.hashing import shingle_sets
from salesloom.llm.jaccard_join import (
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)
from salesloom.llm.jobs import near_duplicate_classes
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    mutate_words,
    reference_shingles,
    random_words,
)
from tests.support import assert_same_rows, rows, read_table_rows


def brute_force(texts, threshold=Fraction(4, 5)):
    """Compute (doc_id, class_id, n_links) rows from the Jaccard similarity of every pair that shares a shingle."""
    sets = {doc_id: reference_shingles(text) or {()} for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in sets}
    degrees = Counter()
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    return [(doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in sets]


def test_chooses_most_selective_banding_that_meets_recall():
    bands, band_rows = choose_banding(0.8, 0.99999, 256)
    assert (bands, band_rows) == (38, 6)
    assert (
        1 - (1 - 0.8**band_rows) ** bands
        >= 0.99999
        > 1 - (1 - 0.8**band_rows) ** (bands - 1)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.99999, 16)


def test_sample_corpus_matches_brute_force(spark, medium_tables):
    texts = {row[0]: row[1] for row in read_table_rows(medium_tables, "documents")}
    assert_same_rows(near_duplicate_classes(spark, medium_tables), brute_force(texts))


def test_hot_buckets_chains_and_edge_cases_match_brute_force(as_if_large):
    base = random_words(1, 200)
    passage = random_words(2, 60)
    long_text = random_words(3, 30_000)
    chain = random_words(4, 400)
    texts = [mutate_words(base, seed, 1 + seed % 6) for seed in range(120)] + [
        base
    ] * 30
    texts += [
        passage + random_words(f"tail {i // 2}", i // 4 + i % 2) for i in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [long_text, mutate_words(long_text, 0, 300), long_text[:20_000]]
    texts += [
        random_words(5, 12),
        random_words(5, 14),
        random_words(6, 11),
        random_words(6, 13),
    ]
    texts += [
        None,
        "",
        "?!",
        "Two words",
        "two, WORDS!",
        "words two",
        "la " * 50,
        "la " * 5,
    ]
    actual = jaccard_join(
        documents(as_if_large, texts), crowd_size=12, block_shingles=4_000
    )
    assert_same_rows(actual.drop("n_rows"), brute_force(dict(enumerate(texts))))


def test_pivot_pruning_skips_pairwise_comparisons_in_hot_buckets(spark):
    base = random_words(1, 300)
    passage = random_words(2, 40)
    texts = [mutate_words(base, seed, 1) for seed in range(200)] + [
        passage + random_words(f"own {n}", 30) for n in range(200)
    ]
    shingles = shingle_sets(pa.array(map(" ".join, texts)), 5).to_arrow()
    sets = spark.createDataFrame(
        pa.table({"node": range(400), "copies": [1] * 400, "shingles": shingles})
    )
    members = sets.selectExpr("node DIV 200 AS bucket", "node", "200L AS bucket_size")

    members, group_assignments = crowds.split_and_group(
        members, sets, Fraction(4, 5), crowd_size=50
    )
    assert sorted(rows(group_assignments.select("node", "clique"))) == [
        (node, True) for node in range(200)
    ]
    nodes = group_assignments.selectExpr("*", "1L AS copies", "296 AS size")
    link_counts = tiles.count_links(
        members, nodes, sets.where("false"), Fraction(4, 5), block_shingles=3_000
    )
    assert sorted(rows(link_counts)) == [(node, 199, 0) for node in range(200)]


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = " ".join(random_words(1, 80))
    other_text = " ".join(random_words(2, 80))
    input_rows = [
        (5, text, "first", 1),
        (5, text, "first", 1),
        (7, text + " more", "near copy", 2),
        (8, other_text, "same id", 3),
        (8, "0 " + other_text[::-1], "same id", None),
        (None, text, "no id", 4),
        (9, None, None, 5),
        (10, "", "empty", 6),
        (None, "a text of its own", "no id", 7),
    ]
    deduplicated = drop_near_duplicates(
        spark.createDataFrame(input_rows, f"{DOCS_SCHEMA}, row string, class_id int")
    )
    assert deduplicated.columns == ["doc_id", "text", "row", "class_id"]
    assert_same_rows(
        deduplicated, [input_rows[0], input_rows[3], input_rows[6], input_rows[8]]
    )


def test_empty_input_returns_no_classes(spark):
    assert rows(jaccard_join(documents(spark, []))) == []
