import math
import random
import re

import pytest

from salesloom.llm.jobs import document_licenses
from salesloom.llm.license_templates import LICENSE_NAMES, Template
from salesloom.llm.licenses import scan_licenses
from tests.llm.support import DOCS_SCHEMA, documents, random_words
from tests.support import assert_same_rows, rows, read_table_rows

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def expected_license_matches(doc_id, text):
    words = split_words(text)
    phrases = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    matches = [
        (pos, phrases[p])
        for pos in range(len(words))
        for p in phrases
        if tuple(words[pos : pos + len(p)]) == p
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_license_names_in_sample_corpus_match_reference(spark, medium_tables):
    actual = document_licenses(spark, medium_tables)
    assert actual.columns == [*BASE_COLUMNS, "labels", "score"]
    expected = [
        expected_license_matches(*row[:2])
        for row in read_table_rows(medium_tables, "documents")
    ]
    assert_same_rows(actual.select(BASE_COLUMNS), expected)


def test_finds_license_names_at_any_offset_in_edge_case_texts(spark):
    texts = ["x " * offset + "GENERAL\npublic--License mit" for offset in range(20)]
    texts += [
        None,
        "",
        "mit license " * 3_000,
        "MİT license, mit\u00a0license, license mit",
        "apache mit license",
    ]
    input_rows = [
        *enumerate(texts),
        (None, "mit license"),
        (0, texts[0]),
        (0, "apache license"),
    ]
    docs = spark.createDataFrame(input_rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS words", "2 AS row_id", "3 AS score"
    )
    assert_same_rows(
        scan_licenses(docs).documents.select(BASE_COLUMNS),
        [expected_license_matches(*row) for row in input_rows],
    )


@pytest.mark.parametrize("percent", [50, 85])
def test_block_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(24)]
    weights = [1 / (rank + 2) for rank in range(24)]
    templates = [
        Template(f"t{size}", " ".join(rng.choices(vocabulary, weights, k=size)))
        for size in (2, 5, 8, 9, 20)
    ]
    texts = [rng.choices(vocabulary, weights, k=rng.randint(0, 70)) for _ in range(40)]

    expected = []
    for template in templates:
        template_words = set(template.text.split())
        stride = next(
            size for size in (8, 16, 32) if size >= len(template.text.split())
        )
        for doc_id, words in enumerate(texts):
            for start in range(0, len(words), stride):
                overlap = len(template_words & set(words[start : start + 2 * stride]))
                if overlap >= math.ceil(percent * len(template_words) / 100):
                    expected.append(
                        (doc_id, template.label, start, overlap / len(template_words))
                    )
    blocks = scan_licenses(documents(spark, texts), templates, percent / 100).blocks
    assert len({label for _, label, _, _ in expected}) > 2
    assert_same_rows(
        blocks.select("doc_id", "label", "block_start", "containment"), expected
    )


def test_labels_reworded_notices_and_ignores_incidental_keywords(spark):
    notice = (
        "Permission is granted, free of charge,\nto any person obtaining one copy of this software and associated "
        "documentation files"
    )
    texts = [
        [*random_words(1, 61), notice, *random_words(2, 9)],
        "Licensed under CC BY-NC 4.0. Apache License.",
        "license from MIT",
    ]
    actual = scan_licenses(documents(spark, texts)).documents.select(
        "doc_id", "base_labels", "labels", "score"
    )
    assert_same_rows(
        actual,
        [
            (0, "", "mit", 17 / 19),
            (1, "apache", "apache,cc-by-nc", 1.0),
            (2, "", "", 0.0),
        ],
    )


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert rows(scan_licenses(documents(spark, []), LICENSE_NAMES).documents) == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [Template("blank", "--")])
