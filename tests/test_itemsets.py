"""Frequent sets equal a count over every possible set."""

from itertools import combinations

from feedmart.operators.itemsets import frequent_sets, pack_baskets


def test_frequent_sets_match_a_direct_count(spark):
    baskets = [tuple((n * 7 + i * n // 3) % (i + 2) == 0 for i in range(6)) for n in range(150)]
    frame = spark.createDataFrame(baskets, ", ".join(f"i{i} boolean" for i in range(6))).repartition(3)
    want = {}
    for size in range(1, 7):
        for items in combinations(range(6), size):
            n = sum(all(basket[i] for i in items) for basket in baskets)
            if n >= 5:
                want[items] = n
    got = {tuple(r["items"]): r["n"] for r in frequent_sets(pack_baskets(frame), 6, 5).collect()}
    assert max(map(len, want)) >= 3
    assert got == want
