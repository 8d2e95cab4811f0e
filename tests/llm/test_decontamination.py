from fractions import Fraction

import pytest

from salesloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    plan_partitions,
)
from salesloom.llm.jobs import benchmark_leaks
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    mutate_words,
    reference_shingles,
    random_words,
)
from tests.support import assert_same_rows, read_table_rows


def brute_force(docs, items, threshold=Fraction(4, 5)):
    items = [(item_id, reference_shingles(text)) for item_id, text in items]
    return [
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, reference_shingles(text)) for doc_id, text, *_ in docs
        )
        for item_id, item_shingles in items
        if item_shingles
        and len(item_shingles & doc_shingles) >= threshold * len(item_shingles)
    ]


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_larger_partitions_get_more_hashes_for_the_same_recall():
    partitions = plan_partitions({8: 10, 40: 50}, 0.999)
    assert list(partitions) == [16, 32, 48, 64, 80, 96, 112, 128]
    for bound, num_hashes in partitions.items():
        assert (
            (1 - 8 / (9 + bound)) ** num_hashes
            <= 0.001
            < (1 - 8 / (9 + bound)) ** (num_hashes - 1)
        )


def test_sample_corpus_matches_brute_force(spark, medium_tables):
    expected = brute_force(
        read_table_rows(medium_tables, "documents"),
        read_table_rows(medium_tables, "benchmark"),
    )
    assert len(expected) > 10
    assert_same_rows(benchmark_leaks(spark, medium_tables), expected)


@pytest.mark.parametrize(("shortest", "filter_bytes"), [(3, 1 << 20), (14, 8)])
def test_injected_benchmark_items_match_brute_force(
    as_if_large, shortest, filter_bytes
):
    template = random_words("template", 25)
    items = [
        random_words(f"item {size}", size)
        for size in (shortest, shortest + 2, 24, 60, 400)
    ]
    items += [template + random_words(f"question {i}", i) for i in range(1, 30)] + [
        None,
        "",
        "?",
    ]
    long_text = random_words("long", 30_000)
    split_item = items[4]
    texts = [
        random_words(i, 37 * i) + item + random_words(-i, i)
        for i, item in enumerate(items[:12])
    ]
    texts += [
        long_text + items[1],
        items[2][:20],
        items[2][:19],
        mutate_words(items[3], 1, 2),
        mutate_words(items[3], 2, 4),
    ]
    texts += [
        split_item[:130]
        + long_text[:900]
        + split_item[260:]
        + long_text[:50]
        + split_item[130:260]
    ]
    texts += [template, ", ".join(items[2]).upper(), long_text, None, ""]
    actual = find_contamination(
        documents(as_if_large, texts),
        benchmark(as_if_large, items),
        filter_bytes=filter_bytes,
    )
    assert_same_rows(
        actual.drop("text_hash"), brute_force(enumerate(texts), enumerate(items))
    )


def test_reports_every_contaminated_document_including_duplicates(as_if_large):
    items = [random_words("much quoted", 30), random_words("quoted once", 30)]
    texts = [items[0] + random_words("page", 40)] * 400 + [
        random_words(i, 25) + items[0] for i in range(400)
    ]
    texts += [items[0][:24] + random_words(i, 25) for i in range(400)] + [
        items[0] + items[1]
    ]
    expected = brute_force(enumerate(texts), enumerate(items))
    assert len(expected) == 802
    actual = find_contamination(
        documents(as_if_large, texts), benchmark(as_if_large, items)
    )
    assert_same_rows(actual.drop("text_hash"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    item = " ".join(random_words(1, 20))
    clean_rows = [
        (1, "clean", 0),
        (1, "clean", 0),
        (None, "clean too", 1),
        (3, None, None),
    ]
    contaminated_rows = [(1, item, 2), (None, item, 3), (2, item, 4), (2, item, 4)]
    docs = spark.createDataFrame(
        clean_rows + contaminated_rows, f"{DOCS_SCHEMA}, text_hash int"
    )
    items = spark.createDataFrame(
        [(None, item), (None, item)], "item_id long, text string"
    )
    assert_same_rows(drop_contaminated(docs, items), clean_rows)
    assert drop_contaminated(docs, items.where("false")).count() == 8
