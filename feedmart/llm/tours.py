"""Sums over the subtrees of a large tree, by its Euler tour.

The tour enters and leaves every node once, so a subtree lies between its top's two arcs. With
every arc's weight added up to the end of the tour, the difference of the two is the subtree's sum.

The tour is a linked list, ranked in two steps. Each task first follows the arcs whose successor
it holds itself; what is left is a much shorter list of such chains. Pointer doubling then ranks
the chains, in as many rounds as the logarithm of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Nodes that a task holds at once, about.
TASK_NODES = 50_000
# monotonically_increasing_id() keeps a row's partition in the bits above these.
_PARTITION_BIT = 33


def number_nodes(nodes: DataFrame, *order: str, task_nodes: int = TASK_NODES) -> DataFrame:
    """Add ``id``, a number that rises with ``order``, and store the rows by ranges of it.

    The tour is short where parents, children and siblings are close in this order.
    """
    stored = nodes.checkpoint()
    tasks = stored.count() // task_nodes + 1
    return stored.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _task(id: str) -> Column:
    return F.shiftright(id, _PARTITION_BIT)


def _arcs(nodes: DataFrame) -> DataFrame:
    """The successors of each node's two arcs: ``2 * id`` enters a node, ``2 * id + 1`` leaves it."""
    children = nodes.where("parent is not null").select("id", "parent", _task("id").alias("task"))
    # A node may have very many children: the next one is sought in the same task's first.
    first = children.groupBy("parent", "task").agg(F.min("id").alias("first"))
    next_task = F.lead("first").over(Window.partitionBy("parent").orderBy("task"))
    after = first.select("parent", "task", next_task.alias("later"))
    next_here = F.lead("id").over(Window.partitionBy("parent", "task").orderBy("id"))
    siblings = children.withColumn("here", next_here).join(after, ["parent", "task"]).select("id", F.coalesce("here", "later").alias("sibling"))
    down = first.groupBy("parent").agg(F.min("first").alias("child")).withColumnRenamed("parent", "id")
    linked = nodes.join(siblings, "id", "left").join(down, "id", "left")
    return linked.select(
        "id",
        F.coalesce(2 * F.col("child"), 2 * F.col("id") + 1).alias("after_enter"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("after_leave"),
        *[name for name in nodes.columns if name not in ("id", "parent")],
    )


def _follow(next_: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of linked lists, its list's last one and the weights from it to there.

    ``next_`` holds places in the same arrays; the last element of a list points to itself.
    """
    sums = weights.copy()
    sums[:, next_ == np.arange(len(next_))] = 0
    while True:
        further = next_[next_]
        if (further == next_).all():
            return next_, sums + weights[:, next_]
        sums += sums[:, next_]
        next_ = further


def _chain(frames: Iterator[pd.DataFrame], values: list[str]) -> Iterator[pd.DataFrame]:
    """Follow the arcs of one task's nodes as far as it holds them."""
    held = list(frames)
    if not held:
        return
    nodes = pd.concat(held).sort_values("id", ignore_index=True)
    arcs = np.stack([2 * nodes["id"], 2 * nodes["id"] + 1], axis=1).ravel()
    after = nodes[["after_enter", "after_leave"]].to_numpy(np.int64).ravel()
    place = np.minimum(np.searchsorted(arcs, after), len(arcs) - 1)
    here = arcs[place] == after
    weights = np.zeros((len(values), len(arcs)), np.int64)
    weights[:, ::2] = nodes[values].to_numpy(np.int64).T
    last, sums = _follow(np.where(here, place, np.arange(len(arcs))), weights)
    found = {"id": nodes["id"], "enter_chain": arcs[last[::2]], "leave_chain": arcs[last[1::2]]}
    for value, row in zip(values, sums):
        found |= {f"enter_{value}": row[::2], f"leave_{value}": row[1::2]}
    # Where a chain ends at this node, the arc in another task with which the tour goes on.
    onward = np.where(here, -1, after)
    yield pd.DataFrame(found | {"enter_next": onward[::2], "leave_next": onward[1::2]})


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` (whole numbers) over each node and all that are below it.

    ``nodes`` comes from :func:`number_nodes`, with ``parent``, the id of each node's parent (null for
    the only root). Returns ``id`` and the sums under the values' names.
    """
    sums = [f"{side}_{value}" for value in values for side in ("enter", "leave")]
    columns = ["id", "enter_chain", "leave_chain", *sums, "enter_next", "leave_next"]
    arcs = _arcs(nodes.select("id", "parent", *values))
    tasks = arcs.select(F.max(_task("id"))).first()[0] or 0
    chained = (
        arcs.repartitionByRange(tasks + 1, _task("id"))
        .mapInPandas(lambda frames: _chain(frames, values), ", ".join(f"{name} long" for name in columns))
        .checkpoint()
    )
    later = _rank_chains(chained, values)
    # A subtree that begins and ends in one chain needs no other chain's sums.
    split = F.col("enter_chain") != F.col("leave_chain")
    inner = chained.where(~split).select("id", *[(F.col(f"enter_{v}") - F.col(f"leave_{v}")).alias(v) for v in values])
    outer = chained.where(split)
    for side in ("enter", "leave"):
        outer = outer.join(later.select(F.col("chain").alias(f"{side}_chain"), *[F.col(v).alias(f"after_{side}_{v}") for v in values]), f"{side}_chain")
    whole = [
        F.expr(f"enter_{v} + after_enter_{v} - leave_{v} - after_leave_{v}").alias(v) for v in values
    ]
    return inner.unionByName(outer.select("id", *whole))


def _rank_chains(chained: DataFrame, values: list[str]) -> DataFrame:
    """For each chain, named after its last arc, the sums of ``values`` over all later chains."""

    def side(name: str, arc: Column) -> DataFrame:
        return chained.select(arc.alias("arc"), F.col(f"{name}_chain").alias("chain"), F.col(f"{name}_next").alias("head"), *[F.col(f"{name}_{v}").alias(v) for v in values])

    arcs = side("enter", 2 * F.col("id")).unionByName(side("leave", 2 * F.col("id") + 1))
    ends = arcs.where("arc = chain").select("chain", "head")
    heads = arcs.select(F.col("arc").alias("head"), F.col("chain").alias("next"), *values)
    chains = ends.join(heads, "head", "left").select("chain", "next", *[F.coalesce(v, F.lit(0)).alias(v) for v in values]).checkpoint()
    while chains.where("next is not null").limit(1).count():
        hops = chains.select(F.col("chain").alias("next"), F.col("next").alias("further"), *[F.col(v).alias(f"next_{v}") for v in values])
        added = [(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values]
        chains = chains.join(hops, "next", "left").select("chain", F.col("further").alias("next"), *added).checkpoint()
    return chains
