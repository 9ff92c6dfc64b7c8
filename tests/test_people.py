"""People behind consumer links: close spellings and their transitive groups, by brute force."""

import random
from collections import defaultdict

import pandas as pd
import pytest

from feedmart.operators.spelling import close_pairs
from feedmart.plans.identity import resolve_people
from feedmart.sources.tables import FeedTables


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


@pytest.mark.parametrize("small_block", [0, 1_000])
def test_close_pairs_equal_all_distances(spark, small_block):
    rng = random.Random(6)
    names = {"", "é", "ab"}
    while len(names) < 150:
        base = rng.choice(["ANNA LEE", "JOSÉ ORTIZ", "BO", "KIM"])
        letters = list(base)
        for _ in range(rng.randint(0, 5)):
            place = rng.randint(0, len(letters))
            letters[place : place + rng.randint(0, 1)] = rng.choice(["", "A", "É", " "])
        names.add("".join(letters))
    rows = [(i % 2, i, name) for i, name in enumerate(sorted(names))]
    table = spark.createDataFrame(rows, "home int, id long, text string").repartition(4)
    found = {tuple(r) for r in close_pairs(table, ["home"], 3, small_block).collect()}
    assert found == {(i, j) for h, i, a in rows for g, j, b in rows if i < j and h == g and distance(a, b) <= 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_a_search_over_all_pairs(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    feed = pd.read_parquet(f"{tables_dir}/consumer_feed.parquet")
    feed = feed[feed.delivery_id.isin(FeedTables(spark, tables_dir).pointer.listed)]
    texts = ["INPUT_ABILITEC_CONSUMER_LINK_16BYTE", "INPUT_ABILITEC_ADDRESS_LINK_16BYTE", "INPUT_FIRST_NAME_3131", "INPUT_LAST_NAME_3131", "IBE8623_01"]
    key, home, first, last, born = (feed[c].fillna("").str.strip(" ").str.upper() for c in texts)
    group = {k: k for k in key if k}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    blocks = defaultdict(set)
    for k, h, f, l, y in zip(key, home, first, last, born):
        if k and h not in ("", "0" * 16) and f and l and y not in ("", "0000"):
            blocks[h, y].add((k, f"{f} {l}"))
    for block in blocks.values():
        for k, name in block:
            for other, spelled in block:
                if k != other and distance(name, spelled) <= 3:
                    low, high = sorted([top(k), top(other)])
                    group[high] = low
    people = defaultdict(list)
    for k in group:
        people[top(k)].append(k)
    expected = {(k, min(keys), len(keys)) for keys in people.values() for k in keys}
    assert max(len(keys) for keys in people.values()) > 1
    assert {tuple(r) for r in resolve_people(spark, tables_dir).collect()} == expected
