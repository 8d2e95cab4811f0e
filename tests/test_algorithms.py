"""Test the distributed algorithms against brute-force references on synthetic data with skewed groups."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, rank

from salesloom.operators.baskets import find_frequent_pairs
from salesloom.operators.graphs import connected_components, resolve_chains
from salesloom.operators.ordering import OrderedGroups, exact_medians, number_rows
from salesloom.operators.similarity import find_fuzzy_matches
from salesloom.plans import identities, reporting
from tests import by_hand
from tests.by_hand import edit_distance, folded, tidied
from tests.support import assert_same_rows, rows, read_table_rows


@pytest.fixture(scope="module")
def grouped_values():
    rng = random.Random(1)
    return [
        (rng.choice([0, 0, 0, 1, 2, None, n + 3]), rng.randrange(25), n)
        for n in range(400)
    ]


def test_row_numbers_are_consecutive_across_partitions(as_if_large):
    numbered_df = number_rows(as_if_large.range(100).orderBy(desc("id")))
    assert rows(numbered_df) == [(100 - number, number) for number in range(1, 101)]


def test_ordered_groups_match_window_functions(as_if_large, grouped_values):
    df = as_if_large.createDataFrame(grouped_values, "g int, v int, n int")
    rank_window = Window.partitionBy("g").orderBy("v")
    row_window = Window.partitionBy("g").orderBy("v", "n")
    assert_same_rows(
        OrderedGroups.of(df, ["g"], ["v"]).rank("r").rows,
        rows(df.select("*", rank().over(rank_window))),
    )

    groups = OrderedGroups.of(df, ["g"], ["v", "n"])
    result_df = (
        groups.running_sum("s", col("v"))
        .previous("p", ["n"])
        .following("f", ["n"])
        .rows
    )
    expected_df = df.select(
        "*",
        F.sum("v").over(row_window),
        lag("n").over(row_window),
        lead("n").over(row_window),
    )
    assert_same_rows(
        result_df.select("g", "v", "n", "s", "p.n", "f.n"), rows(expected_df)
    )


def test_exact_medians(as_if_large, grouped_values):
    groups = defaultdict(list)
    for group, value, _ in grouped_values:
        groups[group].append(value)
    result_df = exact_medians(
        as_if_large.createDataFrame(grouped_values, "g int, v int, n int"), ["g"], "v"
    )
    assert_same_rows(
        result_df,
        [
            (group, len(values), float(statistics.median(values)))
            for group, values in groups.items()
        ],
    )


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_frequent_pairs(as_if_large, least):
    rng = random.Random(least)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 40, 30, 20, 20, *[1, 2, 3, 5] * 20]
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_pairs(
        as_if_large.createDataFrame(basket_items, "basket int, item int"),
        least,
        block_size=6,
    )
    assert_same_rows(
        result_df, [(*pair, count) for pair, count in counts.items() if count >= least]
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    successors = {node: node + 1 for node in range(70)} | dict.fromkeys(
        range(200, 240), 3
    )
    successors |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 101}

    def follow_chain(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    result_df = resolve_chains(
        spark.createDataFrame(list(successors.items()), "node int, successor int")
    )
    assert_same_rows(result_df, [(node, *follow_chain(node)) for node in successors])


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((150, node) for node in range(100, 140)),
        (200, 200),
        (301, 300),
        (300, 301),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(
        result_df,
        [
            (node, label)
            for node, label in reference_connected_components(edges).items()
            if node != label
        ],
    )


@pytest.mark.parametrize("most", [1, 2])
def test_fuzzy_matching_finds_all_matches_at_any_string_length(spark, most):
    rng = random.Random(most)
    alphabet = "ab \N{WRAPPED PRESENT}"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = sorted(
        {"".join(rng.choices(alphabet, k=length)) for length in [*range(40), 60]}
    )
    probes = sorted({add_typos(target) for target in targets * 4})
    candidates = [
        (a, b, edit_distance(a, b))
        for a in probes
        for b in targets
        if abs(len(a) - len(b)) <= most
    ]
    dfs = spark.createDataFrame(zip(probes), "probe string"), spark.createDataFrame(
        zip(targets), "target string"
    )
    assert_same_rows(
        find_fuzzy_matches(*dfs, most),
        [match for match in candidates if match[2] <= most],
    )


@pytest.fixture(params=["awkward_folder", "small_tables", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_sellers(folder):
    return {
        (tidied(seller), tidied(name))
        for seller, name, _ in read_table_rows(folder, "sellers")
        if tidied(seller)
    }


def test_entered_names_match_nearest_seller_by_edit_distance(as_if_large, folder):
    expected = []
    named_sellers = [(seller, name) for seller, name in read_sellers(folder) if name]
    for entered_name in {
        tidied(row[3]) for row in read_table_rows(folder, "shop_exports")
    } - {None}:
        ranked = sorted(
            (edit_distance(folded(entered_name), folded(name)), seller, name)
            for seller, name in named_sellers
        )
        distance, seller, name = ranked[0]
        tied_sellers = {
            other_seller
            for other_distance, other_seller, _ in ranked
            if other_distance == distance
        }
        expected.append(
            (entered_name, seller, name, distance, len(tied_sellers))
            if distance <= 2
            else (entered_name, None, None, None, 0)
        )
    assert_same_rows(identities.match_seller_names(as_if_large, folder), expected)


def test_seller_ids_are_grouped_through_shared_names(as_if_large, folder):
    names = defaultdict(set)
    for seller, name in read_sellers(folder):
        names[seller] |= {folded(name)} if name else set()
    group_by_seller = reference_connected_components(
        [(a, b) for a in names for b in names if a == b or names[a] & names[b]]
    )
    expected = []
    for seller, group in group_by_seller.items():
        member_names = [
            names[other] for other in names if group_by_seller[other] == group
        ]
        expected.append(
            (seller, group, len(member_names), len(set().union(*member_names)))
        )
    assert_same_rows(identities.group_seller_identities(as_if_large, folder), expected)


@pytest.mark.parametrize("tables", ["awkward_folder", "medium_tables"])
def test_spelling_variants_are_aggregated_by_normalized_key(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = defaultdict(list)
    lines, products, sellers = (
        by_hand.cleaned(read_table_rows(folder, t))
        for t in ("order_lines", "products", "sellers")
    )
    for sale in by_hand.left_joined(
        by_hand.left_joined(lines, 1, products), 7, sellers
    ):
        price, category, name = sale[3], sale[6], sale[8]
        if name and category:
            groups[folded(name), folded(category)].append(((name, category), price))
    expected = []
    for key, sales in groups.items():
        spelling_counts, prices = Counter(spelling for spelling, _ in sales), [
            price for _, price in sales if price is not None
        ]
        canonical_spelling = min(
            spelling_counts, key=lambda spelling: (-spelling_counts[spelling], spelling)
        )
        expected.append(
            (
                *key,
                *canonical_spelling,
                len(spelling_counts),
                float(sum(prices)),
                len(prices),
                max(prices, default=None),
            )
        )
    assert_same_rows(reporting.normalized_sellers_report(spark, folder), expected)
