"""Trees of shared beginnings of small made-up conversations, against a direct count."""

import random
from collections import defaultdict

import pytest

from feedmart.llm.prefixes import prefix_trie
from feedmart.llm.tours import number_nodes, subtree_sums

TURNS = "conv_id long, turn long, role string, text string, node string"


def tree(spark, turns, ids, **options):
    """Nodes by the turns that lead to them would need the texts; compare what they hold."""
    nodes, ends = prefix_trie(
        spark.createDataFrame([(i,) for i in ids], "conv_id long"), spark.createDataFrame(turns, TURNS), **options
    )
    of = {r.node: (r.conv_id, r.depth) for r in nodes.collect()}
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return {tuple(r) for r in nodes.select(columns).collect()}, {r.conv_id: of[r.node] for r in ends.collect()}


def counted(turns, ids):
    """The same by walking every conversation."""
    said = {i: [] for i in ids}
    for conv_id, turn, role, text, _ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        said[conv_id].append((role or "", text or ""))
    members = defaultdict(set)
    for i, sequence in said.items():
        for depth in range(len(sequence) + 1):
            members[tuple(sequence[:depth])].add(i)
    nodes = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        children = sum(len(p) == len(path) + 1 for p in below)
        parent = min(members[path[:-1]]) if path else None
        nodes.add((min(own), len(path), parent, len(own), children, len(leaves), saved))
    return nodes, {i: (min(members[tuple(s)]), len(s)) for i, s in said.items()}


@pytest.mark.parametrize("task_nodes", [7, 50_000])
def test_tree_equals_a_direct_count(spark, task_nodes):
    rng = random.Random(4)
    turns = []
    for conv_id in range(150):
        for turn in range(rng.randint(0, 6)):
            # Gaps between the numbers don't matter, nor does a missing first one.
            number = None if turn == 0 and rng.random() < 0.3 else turn * 3
            turns.append((conv_id, number, rng.choice(["user", None]), rng.choice(["hm", "", "né", None]), "x"))
    rng.shuffle(turns)
    ids = [*range(150), 3, 900]
    assert tree(spark, turns, ids, task_nodes=task_nodes) == counted(turns, set(ids))


def test_long_conversation_and_copies(spark):
    long = [(5, turn, "user", f"turn {turn % 7}", None) for turn in range(3_000)]
    copies = [(i, 0, "user", "hello", None) for i in range(10, 400)]
    nodes, ends = tree(spark, long + copies, [5, *range(10, 400)], task_nodes=500)
    assert len(nodes) == 3_002
    assert (5, 0, None, 391, 2, 2, 389 * 5) in nodes and (10, 1, 5, 390, 0, 1, 389 * 5) in nodes
    assert ends[5] == (5, 3_000) and set(ends.values()) == {(5, 3_000), (10, 1)}


def test_no_turns(spark):
    assert tree(spark, [], []) == (set(), {})
    assert tree(spark, [], [4, 2]) == ({(2, 0, None, 2, 0, 1, 0)}, {2: (2, 0), 4: (2, 0)})


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_sums_of_trees_over_many_tasks(spark, shape):
    rng = random.Random(5)
    above = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(i)}[shape]
    parents = {i: above(i) if i else None for i in range(400)}
    places = rng.sample(range(400), 400)
    rows = spark.createDataFrame([(i, parents[i], places[i], i * i) for i in parents], "name long, above long, place long, weight long")
    nodes = number_nodes(rows, "place", task_nodes=25)
    ids = nodes.selectExpr("name as above", "id as parent")
    sums = subtree_sums(nodes.join(ids, "above", "left"), ["weight"])
    expected = {i: i * i for i in parents}
    for i in sorted(parents, reverse=True)[:-1]:
        expected[parents[i]] += expected[i]
    assert {r.name: r.weight for r in nodes.select("id", "name").join(sums, "id").collect()} == expected
