"""Test merge chains against nested-loop reference joins, and check that invalid inputs are rejected."""

import random
from collections import Counter, defaultdict

import pytest

from salesloom import MergeChain, chained_join, left_join
from salesloom.errors import ColumnError, MergeError
from salesloom.operators import joins
from salesloom.operators.measures import stats
from tests.by_hand import left_joined
from tests.support import assert_same_rows


def table(spark, schema, *records):
    return spark.createDataFrame(list(records), schema)


def test_left_join_matches_nulls_and_fans_out_duplicate_keys(spark):
    left_df = table(spark, "k string", ("a",), (None,), ("z",))
    right_df = table(
        spark, "k string, v int", ("a", 10), ("a", 11), (None, 20), ("A", 30)
    )
    assert_same_rows(
        left_join(left_df, right_df), [("a", 10), ("a", 11), (None, 20), ("z", None)]
    )
    assert_same_rows(
        left_join(left_df, right_df, match_nulls=False),
        [("a", 10), ("a", 11), (None, None), ("z", None)],
    )


@pytest.fixture(scope="module")
def random_chain(as_if_large):
    """Return sales and two lookup tables with null, duplicate and unmatched keys, plus the expected joined rows."""
    rng, keys = random.Random(5), [None, *range(8)]
    sales = [
        (rng.choice([None, 1, 2, 5]), rng.choice([0, 0, 0, 0, 8, 9, *keys]))
        for _ in range(200)
    ]
    first_lookup, second_lookup = (
        [(rng.choice(keys), rng.choice(keys)) for _ in range(12)] + [(None, 3)]
        for _ in range(2)
    )
    schemas = ["amount int, `k.1` int", "`k.1` int, k2 int", "k2 int, label int"]
    dfs = [
        table(as_if_large, schema, *records)
        for schema, records in zip(schemas, [sales, first_lookup, second_lookup])
    ]
    return dfs, left_joined(left_joined(sales, 1, first_lookup), 2, second_lookup)


@pytest.mark.parametrize(
    "large_from", [0, 2**70], ids=["large lookups", "small lookups"]
)
def test_both_join_strategies_match_reference(random_chain, monkeypatch, large_from):
    dfs, joined_rows = random_chain
    monkeypatch.setattr(joins, "LARGE_LOOKUP_BYTES", large_from)
    assert chained_join(dfs).columns == ["amount", "k.1", "k2", "label"]
    assert_same_rows(chained_join(dfs), joined_rows)

    first_lookup, second_lookup = (
        [row for row in lookup_df.collect() if row[0] is not None]
        for lookup_df in dfs[1:]
    )
    without_null_keys = left_joined(
        left_joined(dfs[0].collect(), 1, first_lookup), 2, second_lookup
    )
    assert_same_rows(chained_join(dfs, match_nulls=False), without_null_keys)


def test_pre_aggregation_matches_post_join_aggregation(random_chain):
    dfs, joined_rows = random_chain
    amounts = defaultdict(list)
    for amount, _, _, label in joined_rows:
        amounts[label] += [] if amount is None else [amount]
    expected = [
        (label, sum(values), len(values), max(values))
        for label, values in amounts.items()
        if label is not None
    ]
    assert_same_rows(MergeChain.of(dfs).totals(["label"], stats("amount")), expected)


@pytest.mark.parametrize(
    "large_from", [0, 2**70], ids=["large lookups", "small lookups"]
)
@pytest.mark.parametrize(
    "required", [["label"], ["amount", "k2"], ["k.1"]], ids=" and ".join
)
def test_counted_rows_match_joined_rows_with_non_null_required_columns(
    random_chain, monkeypatch, required, large_from
):
    dfs, joined_rows = random_chain
    monkeypatch.setattr(joins, "LARGE_LOOKUP_BYTES", large_from)
    chain = MergeChain.of(dfs)
    projected_counts = Counter(
        tuple(row[chain.columns.index(name)] for name in required)
        for row in joined_rows
    )
    result_df = (
        chain.counted_rows(required)
        .groupBy(*(f"`{name}`" for name in required))
        .sum(joins.MERGED_ROWS)
    )
    assert_same_rows(
        result_df,
        [
            (*values, count)
            for values, count in projected_counts.items()
            if None not in values
        ],
    )


def test_counted_rows_avoid_fan_out_on_many_to_many_hot_key(as_if_large):
    sales_df = as_if_large.range(50_000).selectExpr("id AS sale", "1 AS k")
    catalog_df = as_if_large.range(50_000).selectExpr(
        "1 AS k", "id AS version", "if(id < 10, NULL, 'toys') AS category"
    )
    counted_df = MergeChain.of([sales_df, catalog_df]).counted_rows(["category"])
    assert_same_rows(
        counted_df.groupBy("category", joins.MERGED_ROWS).count(),
        [("toys", 49_990, 50_000)],
    )


@pytest.mark.parametrize(
    "factors", [("amount", "price"), ("price", "amount")], ids=" times ".join
)
def test_product_parts_across_two_tables_match_reference(
    random_chain, monkeypatch, factors
):
    (sales_df, first_lookup_df, second_lookup_df), joined_rows = random_chain
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: 0)
    products = defaultdict(list)
    for amount, key, _, label in joined_rows:
        products[key] += [] if None in (amount, label) else [amount * (label - 5)]
    chain = MergeChain.of(
        [
            sales_df,
            first_lookup_df,
            second_lookup_df.selectExpr("k2", "label - 5 AS price"),
        ]
    )
    result_df = chain.product_parts(["k.1"], *factors).selectExpr(
        "`k.1`", "nvl(sum, 0)", "nvl(count, 0)", "max"
    )
    assert any(max(values, default=0) < 0 for values in products.values())
    assert_same_rows(
        result_df,
        [
            (key, sum(values), len(values), max(values, default=None))
            for key, values in products.items()
        ],
    )


def test_product_parts_avoid_fan_out_on_many_to_many_hot_key(as_if_large):
    sales_df = as_if_large.range(200_000).selectExpr("1 AS k", "1 + id % 2 AS quantity")
    prices_df = as_if_large.range(100_000).selectExpr(
        "1 AS k", "10 * (id % 2) AS price"
    )
    result_df = MergeChain.of([sales_df, prices_df]).product_parts(
        ["k"], "price", "quantity"
    )
    assert_same_rows(result_df, [(1, 300_000 * 500_000, 200_000 * 100_000, 20)])


def test_product_parts_avoid_cross_join_of_lookups_with_distinct_values(as_if_large):
    count = 50_000
    quantities_df = as_if_large.range(count).selectExpr("1 AS k", "2 - id AS quantity")
    prices_df = as_if_large.range(count).selectExpr("1 AS k", "3 - id AS price")
    chain = MergeChain.of(
        [table(as_if_large, "k int", (1,), (1,), (2,)), quantities_df, prices_df]
    )
    total = 2 * sum(2 - n for n in range(count)) * sum(3 - n for n in range(count))
    expected = [(1, total, 2 * count**2, (count - 3) * (count - 4)), (2, None, 0, None)]
    assert_same_rows(chain.product_parts(["k"], "price", "quantity"), expected)


def test_single_table_is_returned_unchanged(spark):
    assert_same_rows(chained_join([table(spark, "a int", (1,), (1,))]), [(1,), (1,)])


def test_shared_non_key_columns_get_suffixes(spark):
    df = table(spark, "k int, v int", (1, 2))
    assert left_join(df, df, "k").first().asDict() == {"k": 1, "v_x": 2, "v_y": 2}


def test_explicit_join_key_can_come_from_any_earlier_table(spark):
    dfs = [
        table(spark, f"{a} int, {b} double", (1, 1.0)) for a, b in ("ab", "bc", "ad")
    ]
    assert chained_join(dfs, [None, "a"]).first().asDict() == dict.fromkeys("abcd", 1)


@pytest.mark.parametrize(
    "schemas, keys, complaint",
    [
        (
            ["a int, b int", "b int, c int", "a int, d int"],
            None,
            "table 2 and table 3 share no column",
        ),
        (["ID int", "id int"], None, "share no column"),
        (["a int, b int", "b int, a int"], None, r"choose the key from \['a', 'b'\]"),
        (["a int, b int", "b int, c int"], ["a"], "table 2 has no key column 'a'"),
        (
            ["a int, b int", "b int, c int"],
            ["c"],
            "before table 2 have no key column 'c'",
        ),
        (
            ["k int, v int", "k int, v int", "v int"],
            ["k", "v"],
            r"renamed it to \['v_x', 'v_y'\]",
        ),
        (["k string", "k bigint"], None, "a number in table 2 but a string"),
        (["k int, v int, v_x int", "k int, v int"], ["k"], r"clash: \['v_x'\]"),
        (["k int", "k int"], ["k", "k"], "2 tables need 1 keys"),
        ([], None, "no table"),
    ],
)
def test_merge_chain_rejects_invalid_inputs(spark, schemas, keys, complaint):
    with pytest.raises((MergeError, ColumnError), match=complaint):
        MergeChain.of([table(spark, schema) for schema in schemas], keys)
