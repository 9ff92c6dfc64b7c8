"""Connected components of a bipartite graph (e.g. consumers linked through households).

Label propagation with pointer jumping: every member starts with its own id as label;
each round, a group (household) takes the smallest label of its members, each member takes
the smallest label of its groups, and then the label of its label when that is smaller.
Labels are always member ids of the same component and only decrease, so when no label
changes every member carries the smallest id of its component. Jumping makes long chains
converge in a number of rounds that grows with the logarithm of their length rather than
with the length. Each round is two map-side-combined aggregations and three joins; labels
are checkpointed every round so lineage stays short and a lost executor recomputes at most
one round. A hot group (a big shared building) or a hot label (a giant component) is only
ever joined many-to-one, which adaptive execution splits when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import ensure_checkpoint_dir


def _spread(links: DataFrame, labels: DataFrame) -> DataFrame:
    """One round over links (``m``, ``g``) and labels (``m``, ``label``): new labels, and whether they ``moved``.

    Both inputs grow with the graph, but a few columns of a wide table look small to the
    optimizer, so the joins ask for a merge and no side is sent whole to every executor.
    """
    group_label = links.join(labels.hint("merge"), "m").groupBy("g").agg(F.min("label").alias("glabel"))
    offered = links.join(group_label.hint("merge"), "g").groupBy("m").agg(F.min("glabel").alias("offer"))
    propagated = labels.join(offered.hint("merge"), "m", "left").select(
        "m",
        F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
    )
    hops = propagated.select(F.col("m").alias("label"), F.col("label").alias("hop"))
    return (
        propagated.join(hops.hint("merge"), "label", "left")
        .select(
            "m",
            F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"),
        )
        .join(labels.select("m", F.col("label").alias("old")).hint("merge"), "m")
        .select("m", "label", (F.col("label") < F.col("old")).alias("moved"))
    )


def bipartite_components(
    members: DataFrame,
    edges: DataFrame,
    member: str = "member",
    group: str = "group",
) -> DataFrame:
    """Label each member with the smallest member id of its connected component.

    ``members``: one column ``member`` listing every member (members without edges are
    their own component). ``edges``: columns ``member`` and ``group``.
    Returns columns ``member``, ``component``.
    """
    ensure_checkpoint_dir(members.sparkSession)
    links = edges.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct()
    labels = members.select(F.col(member).alias("m")).distinct().select("m", F.col("m").alias("label"))
    labels = labels.checkpoint()
    while True:
        updated = _spread(links, labels).checkpoint()
        changed = updated.where(F.col("moved")).limit(1).count()
        labels = updated.select("m", "label")
        if not changed:
            break
    return labels.select(F.col("m").alias(member), F.col("label").alias("component"))
