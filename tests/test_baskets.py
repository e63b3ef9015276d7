"""Basket analysis against brute-force counts on small made-up baskets."""

from __future__ import annotations

from itertools import combinations

from tillroll.plans.baskets import frequent_product_sets, product_pair_affinity

# Made-up baskets: order id -> products (repeated lines included on purpose).
BASKETS = {
    "O1": ["A", "B", "C"],
    "O2": ["A", "B"],
    "O3": ["A", "B", "B", "C", "D"],
    "O4": ["C", "D"],
    "O5": ["A"],
    "O6": ["B", "C", "D"],
    "O7": ["A", "B", "C"],
    "O8": ["E"],
}


def _lines(spark):
    rows = [(o, p) for o, ps in BASKETS.items() for p in ps]
    return spark.createDataFrame(rows, "order_id string, product_id string")


def _brute_sets(min_count):
    sets = {}
    for items in BASKETS.values():
        u = sorted(set(items))
        for k in range(1, len(u) + 1):
            for s in combinations(u, k):
                sets[s] = sets.get(s, 0) + 1
    return {s: c for s, c in sets.items() if c >= min_count}


def test_frequent_sets_equal_brute_force(spark):
    got = {tuple(r["items"]): r["orders"] for r in frequent_product_sets(_lines(spark), min_support=0.25).collect()}
    assert got == _brute_sets(2)


def test_pair_affinity_equal_brute_force(spark):
    n = len(BASKETS)
    single = _brute_sets(1)
    pairs = {s: c for s, c in _brute_sets(2).items() if len(s) == 2}
    got = {(r["product_a"], r["product_b"]): r for r in product_pair_affinity(_lines(spark), min_orders=2).collect()}
    assert set(got) == set(pairs)
    for (a, b), c in pairs.items():
        r = got[(a, b)]
        assert r["pair_orders"] == c
        assert abs(r["support"] - c / n) < 1e-12
        assert abs(r["confidence_a_to_b"] - c / single[(a,)]) < 1e-12
        assert abs(r["lift"] - (c / n) / ((single[(a,)] / n) * (single[(b,)] / n))) < 1e-9
