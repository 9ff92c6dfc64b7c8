"""A training mixture in which every source comes up evenly, in proportion to its weight.

The mixture is a sequence of turns, each a block of one source's words. Turn ``t`` belongs to
the source on whose part of the line from 0 to 1 the ``t``-th van der Corput point falls (the
bits of ``t`` reversed, read as a fraction). These points spread evenly from any turn on, so
every stretch of the mixture has the sources' proportions.

A source's documents stand in a shuffled order, one after the other, and again from the
beginning where its share exceeds its size. Its turns cut this line into equal blocks. All
running numbers are built in parts, so that no task gets a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.running import sums_before
from feedmart.session import ensure_checkpoint_dir

# Words in a turn, about. Sources smaller than that get one turn.
BLOCK_WORDS = 10_000
# A source's rows are numbered in up to 2 ** PART_BITS parts.
PART_BITS = 10


def set_targets(sources: DataFrame, words: float, most: float = 2.0) -> DataFrame:
    """Share ``words`` among ``sources`` (columns ``size`` and ``weight``) by weight, as ``target``.

    No target exceeds ``most`` times its source's size; what is above goes to the others by
    weight. If all sources are full, less than ``words`` is shared. ``sources`` is read several
    times, so it should be a stored or checkpointed table.
    """
    limit = most * F.col("size")
    level, full = 0.0, -1
    while True:
        # The level is the words for each unit of weight; it rises as sources fill up.
        over = F.col("weight") * level >= limit
        found = sources.agg(
            F.count_if(over).alias("full"),
            F.sum(F.when(over, limit)).alias("taken"),
            F.sum(F.when(~over, F.col("weight"))).alias("open"),
        ).first()
        if found["full"] == full or not found["open"]:
            break
        full, level = found["full"], max(words - (found["taken"] or 0.0), 0.0) / found["open"]
    share = F.when(over, limit).otherwise(F.col("weight") * level)
    return sources.withColumn("target", share.cast("double"))


def _before(rows: DataFrame, value: str, hashed: Column, order: Column) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the rows with the same ``key`` that come earlier.

    Rows are ordered by ``hashed``, evenly spread whole numbers of 64 bits, then by ``order``.
    """
    return sums_before(rows, ["key"], F.shiftright(hashed, 64 - PART_BITS), [hashed, order], {"before": value})


def _count_turns(sources: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Give each source its part of the line, as ``turns`` points from ``first`` on.

    The line has a power of two of points, at least one for every block of ``block_words``
    words that a source has begun. Also returns how many bits number the points.
    """
    wanted = sources.withColumn("wanted", F.ceil(F.col("words") / block_words)).where("wanted > 0").checkpoint()
    total = wanted.agg(F.sum("wanted")).first()[0] or 1
    bits = max(total - 1, 1).bit_length()
    # Here all sources are the rows of one group.
    named = wanted.withColumnsRenamed({"key": "name"}).withColumn("key", F.lit(0))
    placed = _before(named, "wanted", F.xxhash64("name"), F.col("name"))

    def point(wanted_before: str) -> Column:
        return F.expr(f"(cast({wanted_before} as decimal(19, 0)) * {1 << bits} + {total - 1}) div {total}")

    placed = placed.select(F.col("name").alias("key"), "size", "words", point("before").alias("first"), point("before + wanted").alias("end"))
    return placed.withColumn("turns", F.col("end") - F.col("first")).drop("end").checkpoint(), bits


def _take_turns(sources: DataFrame, bits: int) -> DataFrame:
    """Every turn of the mixture with its source and the source's block that it takes."""
    # A source with many turns lists them in pieces, which are dealt over all tasks.
    step = 1 << PART_BITS
    pieces = sources.select("key", "first", "turns", F.explode(F.sequence(F.lit(0), F.col("turns") - 1, F.lit(step))).alias("piece"))
    begin, last = F.col("first") + F.col("piece"), F.col("first") + F.least(F.col("piece") + step, F.col("turns")) - 1
    points = pieces.repartition("key", "piece").select("key", F.explode(F.sequence(begin, last)).alias("point"))
    turn = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    turns = points.select("key", turn.alias("turn"), F.lit(1).alias("one"))
    # The turn's number, moved to fill 64 bits, is as evenly spread as a hash.
    spread = F.shiftleft(F.col("turn") - (1 << (bits - 1)), 64 - bits)
    return _before(turns, "one", spread, F.col("turn")).select("key", "turn", F.col("before").alias("block"))


def mix_sources(documents: DataFrame, sources: DataFrame, id: str = "doc_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixture in which each source of ``documents`` gives its ``target`` of words.

    ``documents`` has the columns ``id`` (unique), ``source`` and ``size`` (in words);
    ``sources`` has a row per source with ``source``, ``size`` (the sum) and ``target``. A null
    source is a source like any other. Documents without words, and sources without a target,
    take no part. Both tables are read more than once.

    Returns a row per stretch of words: ``turn`` (from 0; some numbers may be missing), ``place``
    (words before it in the turn), ``id``, ``start`` (its first word in the document) and
    ``length``. The same tables always give the same mixture.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    lines, bits = _count_turns(sources.select(key, "size", F.floor("target").alias("words")), block_words)
    turns = _take_turns(lines, bits)

    rows = documents.where("size > 0").select(F.col(id).alias("id"), key, F.col("size").alias("length"))
    rows = _before(rows, "length", F.xxhash64("id"), F.col("id")).join(lines, "key")
    # The first ``longer`` blocks have one word more than the others.
    rows = rows.withColumns({"block_length": F.expr("words div turns"), "longer": F.col("words") % F.col("turns")})
    rows = rows.withColumn("round", F.explode(F.sequence(F.lit(0), F.expr("(words - 1) div size"))))
    rows = rows.withColumn("from", F.expr("round * size + before")).where("from < words")
    rows = rows.withColumn("to", F.expr("least(from + length, words)"))

    def block_of(word: str) -> str:
        after = f"({word} - longer * (block_length + 1))"
        return f"if({after} < 0, {word} div (block_length + 1), longer + {after} div greatest(block_length, 1))"

    def begins(block: str) -> str:
        return f"(({block}) * block_length + least({block}, longer))"

    pieces = rows.withColumn("block", F.explode(F.expr(f"sequence({block_of('from')}, {block_of('(to - 1)')})")))
    start, end = F.expr(f"greatest(from, {begins('block')})"), F.expr(f"least(to, {begins('block + 1')})")
    pieces = pieces.select(
        "key", "block", "id", (start - F.expr(begins("block"))).alias("place"), (start - F.col("from")).alias("start"), (end - start).alias("length")
    )
    return pieces.join(turns, ["key", "block"]).select("turn", "place", F.col("id").alias(id), "start", "length")
