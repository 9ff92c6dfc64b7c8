"""Pairs of texts that are spelled almost alike, within blocks of any size.

In a small block every pair is compared. In a large one, only texts that share a piece are:
cut into one piece more than there may be edits, a text keeps at least one piece whole, found
in the other text at most that many places away. No close pair is missed either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts of a block up to which all its pairs are compared.
SMALL_BLOCK = 50


def close_pairs(texts: DataFrame, block: list[str], edits: int, small_block: int = SMALL_BLOCK) -> DataFrame:
    """Pairs of different texts in the same block that are at most ``edits`` apart.

    ``texts`` has the ``block`` columns, ``id`` (unique) and ``text``, none of them null. An edit
    inserts, deletes or replaces one character. Returns ``one`` and ``other`` (``one < other``).
    """
    sizes = texts.groupBy(*block).agg(F.count(F.lit(1)).alias("size"))
    sized = texts.join(sizes, block).withColumns({"length": F.char_length("text"), "all": F.col("size") <= small_block})
    # Piece ``k`` of a text of length ``l`` begins at ``k * l div pieces``, counted from 0.
    pieces = edits + 1
    width = f"(k + 1) * l div {pieces} - k * l div {pieces}"
    own = f"transform(sequence(0, {edits}), k -> concat_ws(':', string(l), string(k), substring(text, k * l div {pieces} + 1, {width})))"
    near = f"sequence(greatest(0, k * l div {pieces} - {edits}), k * l div {pieces} + {edits})"
    found = f"transform({near}, place -> concat_ws(':', string(l), string(k), substring(text, place + 1, {width})))"
    # The other text is at least as long: it is searched for pieces of the lengths that it may be close to.
    lengths = f"sequence(greatest(0, length - {edits}), length)"
    searched = f"flatten(transform({lengths}, l -> flatten(transform(sequence(0, {edits}), k -> {found}))))"

    def dealt(name: str, keys: str) -> DataFrame:
        key = F.explode(F.expr(f"if(all, array(''), array_distinct({keys}))")).alias("key")
        return sized.select(*block, F.col("id").alias(name), F.col("text").alias(f"{name}_text"), key)

    shorter = dealt("short", f"flatten(transform(array(length), l -> {own}))")
    longer = dealt("long", searched)
    joined = shorter.join(longer, [*block, "key"]).where(F.col("short") != F.col("long"))
    close = joined.where(F.levenshtein("short_text", "long_text", edits) >= 0)
    return close.select(F.least("short", "long").alias("one"), F.greatest("short", "long").alias("other")).distinct()
