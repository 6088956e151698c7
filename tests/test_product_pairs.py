"""Test co-purchased products and fuzzy name matching against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.plans import recorded
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tillflow.operators import baskets
from tillflow.operators.misspellings import suggest_listings

PURCHASES_SCHEMA = "customer_id string, product_name string"


def reference_also_bought(
    purchases: list[tuple], top_n: int, min_shared: int
) -> list[tuple]:
    buyers_by_product = defaultdict(set)
    candidates = defaultdict(list)
    for customer, name in purchases:
        buyers_by_product[name].add(customer)
    for (name, buyers), (other_name, other_buyers) in permutations(
        buyers_by_product.items(), 2
    ):
        if (shared := len(buyers & other_buyers)) >= min_shared:
            candidates[name].append(
                (
                    other_name,
                    len(buyers),
                    len(other_buyers),
                    shared,
                    shared / len(buyers | other_buyers),
                )
            )
    ranked = {
        name: sorted(rows, key=lambda row: (-row[-1], row[0]))[:top_n]
        for name, rows in candidates.items()
    }
    return [
        (name, rank, *row)
        for name, rows in ranked.items()
        for rank, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(("min_shared", "block_products"), [(1, 256), (4, 3)])
def test_large_baskets_are_counted_via_bitmasks_or_blocks(
    spark, min_shared, block_products
):
    rng = random.Random(5)
    names = [f"item {i}" for i in range(40)]
    sizes = [40, 35, 30, 30, 20, *(rng.randint(1, 6) for _ in range(60))]
    purchases = [
        (f"C{customer}", name)
        for customer, size in enumerate(sizes)
        for name in rng.sample(names, size)
    ]
    dirty_rows = [
        (customer, f" {name.upper()}!") for customer, name in purchases[::3]
    ] + [("C1", "***"), (None, names[0])]
    result_df = baskets.find_co_purchased_products(
        create_df(spark, purchases + dirty_rows, PURCHASES_SCHEMA),
        7,
        min_shared,
        block_products,
    )
    assert_rows_equal(
        collect_sorted_rows(result_df), reference_also_bought(purchases, 7, min_shared)
    )


def test_largest_baskets_skip_pair_generation(spark):
    purchases = [
        (f"wholesaler {n}", f"item {item}") for n in range(4) for item in range(3_000)
    ]
    purchases += [(f"C{item // 2}", f"item {item}") for item in range(3_000)]
    input_row_counts = []

    def spy_pair_counts(items, block_products):
        input_row_counts.append(items.count())
        return original_pair_counts(items, block_products)

    with pytest.MonkeyPatch.context() as patch:
        original_pair_counts = baskets._pair_counts
        patch.setattr(baskets, "_pair_counts", spy_pair_counts)
        actual = collect_sorted_rows(
            baskets.find_co_purchased_products(
                create_df(spark, purchases, PURCHASES_SCHEMA)
            )
        )
    assert_rows_equal(
        actual,
        [
            (f"item {item}", 1, f"item {item ^ 1}", 5, 5, 5, 1.0)
            for item in range(3_000)
        ],
    )
    assert input_row_counts == [3_000]


def test_pairs_are_not_shuffled_individually(spark):
    rng = random.Random(7)
    names = [f"item {i}" for i in range(400)]
    purchases = [
        (f"C{customer}", name)
        for customer in range(40)
        for name in rng.sample(names, 100)
    ]
    with recorded(spark) as recording:
        actual = collect_sorted_rows(
            baskets.find_co_purchased_products(
                create_df(spark, purchases, PURCHASES_SCHEMA), top=1
            )
        )
    assert_rows_equal(
        actual, reference_also_bought(purchases, 1, baskets.MIN_SHARED_BUYERS)
    )
    assert recording.rows_shuffled < 6 * len(purchases)


@pytest.mark.parametrize("block_products", [256, 2])
def test_hot_products_with_null_and_duplicate_rows(
    spark, large_data_routes, block_products
):
    rng = random.Random(9)
    hot_products = ["bag", "milk"]
    names = [f"item {i}" for i in range(60)]
    purchases = [
        (f"C{customer}", name)
        for customer in range(150)
        for name in [*hot_products, *rng.sample(names, 3)]
    ]
    dirty_rows = [
        *purchases[::2],
        (None, "bag"),
        ("C1", None),
        ("C2", ""),
        (None, None),
    ]
    with recorded(spark) as recording:
        actual = collect_sorted_rows(
            baskets.find_co_purchased_products(
                create_df(spark, purchases + dirty_rows, PURCHASES_SCHEMA),
                5,
                2,
                block_products,
            )
        )
    assert_rows_equal(actual, reference_also_bought(purchases, 5, 2))
    product_exchanges = [
        node
        for node in recording.nodes("Exchange")
        if re.search(r"\(number#\w+, \d+\), REP", str(node))
    ]
    assert any(re.search(r"NOT number#\w+ IN", str(node)) for node in product_exchanges)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("limit", [0, 1, 4])
def test_finds_all_listings_within_edit_distance_limit(spark, limit):
    rng = random.Random(limit)
    alphabet = "abcd1  \xa0"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(limit + 3)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name.strip()

    listed_names = [
        name
        for _ in range(60)
        if (name := "".join(rng.choices(alphabet, k=rng.randint(1, 22))).strip())
    ]
    catalog = [
        (100 - i, f"{name.upper()}!")
        for i, name in enumerate(listed_names + listed_names[:10])
    ]
    sold_names = [add_typos(name) for name in listed_names * 8]
    expected = []
    for name, count in Counter(
        name for name in sold_names if name and name not in listed_names
    ).items():
        distances = sorted(
            (edit_distance(name, raw_name[:-1].lower()), product_id, raw_name)
            for product_id, raw_name in catalog
        )
        (min_distance, *best_match), ties = distances[0], sum(
            row[0] == distances[0][0] for row in distances
        )
        expected.append(
            (name, count, min_distance, ties, *best_match)
            if min_distance <= limit
            else (name, count, None, 0, None, None)
        )
    assert {row[2] for row in expected} == {None, *range(1, limit + 1)}

    listings_df = create_df(
        spark,
        [*catalog, (200, None), (201, "?")],
        "product_id long, product_name string",
    )
    with recorded(spark) as recording:
        purchases_df = create_df(
            spark, [(None, name) for name in [*sold_names, None]], PURCHASES_SCHEMA
        )
        assert_rows_equal(
            collect_sorted_rows(suggest_listings(purchases_df, listings_df, limit)),
            expected,
        )
    assert recording.unwanted_steps() == []


def test_long_names_are_compared_without_truncation(spark):
    prefix = "ab" * 5_000
    listings_df = create_df(
        spark, [(1, f"{prefix}12345")], "product_id long, product_name string"
    )
    purchases_df = create_df(
        spark, [(None, f"x{prefix}1245"), (None, f"{prefix}67890")], PURCHASES_SCHEMA
    )
    assert [
        row[2:5]
        for row in collect_sorted_rows(suggest_listings(purchases_df, listings_df))
    ] == [(None, 0, None), (2, 1, 1)]
