"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share these turns' nodes, so a model that keeps
what it computed for a node need not read the turns again for the next conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.running import sums_before
from feedmart.llm.tours import TASK_NODES, number_nodes, subtree_sums
from feedmart.session import ensure_checkpoint_dir

# Turns are numbered in stretches of 2 ** STRETCH_BITS, so that a very long conversation is
# spread over many tasks.
STRETCH_BITS = 10
ROOT = "root"
_LOW = 0xFFFFFFFF


def stretch_of(turn: str) -> Column:
    """The stretch of turn numbers that a turn lies in; turns without a number come first."""
    return F.coalesce(F.shiftright(turn, STRETCH_BITS), F.lit(-(1 << 62)))


def _halves(hashed: Column) -> list[Column]:
    """A 64-bit hash as two numbers whose sums over many turns don't overflow."""
    return [hashed.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(hashed, 32)]


def _beginnings(turns: DataFrame) -> DataFrame:
    """A row per turn: the beginning of its conversation up to there, and up to the turn before.

    A beginning is named by its number of turns and the sums of 128 bits of hashes, which
    depend on a turn's role, text and place.
    """
    said = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = turns.select("conv_id", "turn", said.alias("said"), F.octet_length("text").cast("long").alias("bytes"), F.lit(1).alias("one"))
    # From here on no text is moved.
    rows = rows.checkpoint()
    order = [F.asc_nulls_first("turn"), F.col("said")]
    rows = sums_before(rows, ["conv_id"], stretch_of("turn"), order, {"above": "one"})
    hashes = [*_halves(F.xxhash64("above", "said")), *_halves(F.xxhash64("said", "above"))]
    rows = rows.withColumns({f"hash{i}": part for i, part in enumerate(hashes)})
    before = {f"before{i}": f"hash{i}" for i in range(len(hashes))}
    rows = sums_before(rows, ["conv_id"], F.shiftright("above", STRETCH_BITS), [F.col("above")], before)
    through = [F.col(name) + F.col(hashed) for name, hashed in before.items()]
    parent = F.when(F.col("above") > 0, F.concat_ws(".", "above", *before)).otherwise(ROOT)
    return rows.select("conv_id", (F.col("above") + 1).alias("depth"), F.concat_ws(".", F.col("above") + 1, *through).alias("node"), parent.alias("parent"), "bytes")


def prefix_trie(conversations: DataFrame, turns: DataFrame, task_nodes: int = TASK_NODES) -> tuple[DataFrame, DataFrame]:
    """Build the tree of ``conversations`` (``conv_id``) and their ``turns``.

    ``turns`` has ``conv_id``, ``turn`` (whole numbers, smallest and null first; gaps don't matter), ``role``
    and ``text``; null roles and texts count as empty, and every ``conv_id`` must be among ``conversations``, where
    repeated ones count once. Turns with equal numbers are put in an order that depends on what is said only.

    Returns the nodes and the conversations' ends. A node has ``node`` (its name), ``conv_id`` (the smallest
    conversation through it), ``depth`` (turns from the root, which has 0), ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or below it) and ``saved_bytes``: the text, at or
    below it, that needn't be read again. The ends have ``conv_id`` and the ``node`` of its last turn; conversations
    without turns end at the root. Without conversations there are no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    conversations = conversations.select("conv_id").distinct()
    turns = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    begun = _beginnings(turns).checkpoint()

    top = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("above"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes")
    )
    # What is said in a node is the same in all its conversations.
    shared = begun.groupBy("node").agg(
        F.min("parent").alias("above"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes")
    )
    nodes = number_nodes(top.unionByName(shared), "conv_id", "depth", task_nodes=task_nodes)
    children = nodes.groupBy("above").agg(F.count("*").alias("n_children")).withColumnRenamed("above", "node")
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")
    parents = nodes.select(F.col("node").alias("above"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "above", "left").checkpoint()

    weighed = nodes.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    below = subtree_sums(weighed, ["n_leaves", "saved_bytes"])
    tree = nodes.select("id", "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children").join(below, "id").drop("id")

    last = begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return tree, conversations.join(last, "conv_id", "left").fillna(ROOT, "node")
