import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest

from salesloom.llm.jobs import mixing_rates, source_mix
from salesloom.llm.mixing import mix, compute_sampling_rates, compute_source_sizes
from tests.support import assert_same_rows, rows, read_table_rows


def expected_targets(sizes, weights, max_rate=3):
    """Compute per-source targets by repeatedly capping them and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        shares = {
            source: remaining * weights[source] / total_weight if total_weight else 0.0
            for source in uncapped
        }
        newly_capped = {
            source: float(max_rate * sizes[source])
            for source in uncapped
            if shares[source] > max_rate * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, large_tables):
    input_rows = read_table_rows(large_tables, "documents")
    docs = {
        row[0]: (row[3], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")))
        for row in input_rows
    }
    sizes = Counter()
    sum_squares = Counter()
    sampled_sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
        sum_squares[source] += size * size
    targets = expected_targets(sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))))

    actual = source_mix(spark, large_tables).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [(doc_id, n, sizes[s], targets[s]) for doc_id, (s, n) in docs.items()],
    )
    for row in actual:
        assert (
            row.taken
            in (row.size * math.floor(row.rate), row.size * math.ceil(row.rate))
            and row.rate <= 3
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source])
        < 2 * math.sqrt(sum_squares[source])
        for source in sizes
    )


@pytest.mark.parametrize("max_rate", [1.1, 3])
def test_redistributes_excess_until_no_target_exceeds_its_cap(as_if_large, max_rate):
    rng = random.Random(3)
    weights = rng.choices([0.0, 1.0, 1.0, 7.5, None], k=300)
    input_rows = [
        (f"s{n}", int(rng.paretovariate(1.5) * 10) * (n % 9 > 0), weight)
        for n, weight in enumerate(weights)
    ]
    sources = as_if_large.createDataFrame(
        input_rows, "source string, source_size long, weight double"
    )
    expected = expected_targets(
        {s: size for s, size, _ in input_rows},
        {s: weight or 0 for s, _, weight in input_rows},
        max_rate,
    )
    assert_same_rows(
        compute_sampling_rates(sources, max_rate=max_rate).select("source", "target"),
        expected.items(),
    )


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "elt(int(id % 3) + 1, 'thin', NULL, 'unlisted') AS source"
    )
    rates = spark.createDataFrame(
        [("thin", 0.25), (None, 2.5)], "source string, rate double"
    )
    mixed = rows(mix(docs, rates, copy_column="epoch"))
    counts = Counter(row[1:] for row in mixed)
    expected = {
        ("thin", 0): 2_500,
        (None, 0): 10_000,
        (None, 1): 10_000,
        (None, 2): 5_000,
    }
    assert counts == pytest.approx(expected, rel=0.05)
    assert Counter(rows(mix(docs.repartition(5), rates))) == Counter(
        row[:2] for row in mixed
    )


def test_preserves_columns_of_edge_case_rows(spark):
    input_rows = [(1, "a b\x0bc", "é", 0)] * 2 + [
        (2, None, "é", 1),
        (3, "", "Z", 2),
        (None, "x " * 96, None, None),
    ]
    docs = spark.createDataFrame(
        input_rows, "doc_id long, text string, source string, rate int"
    )
    rates = mixing_rates(compute_source_sizes(docs))
    assert_same_rows(
        rates, [("Z", 0, 0.0, 0.0), ("é", 4, 12.0, 3.0), (None, 96, 88.0, 88 / 96)]
    )
    assert_same_rows(mix(docs, rates).where("source IS NOT NULL"), input_rows[:3] * 3)


def test_duplicate_rows_and_ids_are_sampled_and_reported_individually(spark, tmp_path):
    input_rows = [(1, "same three words", "a")] * 100
    input_rows += [(None, f"text {n}", "b") for n in range(2_000)] + [
        (7, f"text {n}", "c") for n in range(2_000)
    ]
    docs = spark.createDataFrame(input_rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = source_mix(spark, str(tmp_path)).collect()
    sampled_sizes = Counter()
    for row in actual:
        sampled_sizes[row.source] += row.taken
    assert len(actual) == len(input_rows) and all(
        row.taken <= 3 * row.size for row in actual
    )
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in actual}, rel=0.06
    )
    assert_same_rows(
        compute_source_sizes(mix(docs, mixing_rates(compute_source_sizes(docs)))),
        sampled_sizes.items(),
    )
