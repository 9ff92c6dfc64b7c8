"""Packing of token sequences for training, with as few sequences as possible.

Only the number of pieces of each length matters for the plan, so it is made from a table
with a row for each length, however many pieces there are. Some small sets of lengths are at
least as good as any other set with their largest piece (Martello and Toth's dominance
criterion); these are fixed for good, and best-fit decreasing packs what is left. Pieces are
then numbered by length, and each number has its place in the plan.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.byte_level import byte_characters
from feedmart.session import ensure_checkpoint_dir

# The split pattern of byte-level vocabularies without one of their own.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The faster encoder fails on about a million white-space characters in a row. Texts with such
# stretches go to the tokenizers library, which gives the same ids.
_LONG_SPACE = 100_000
_has_long_space = re.compile(r"\s{%d}" % _LONG_SPACE).search


@cache
def _library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """Encoding of a byte-level BPE vocabulary in a ``tokenizers`` file, whose ids are merge ranks."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte = {character: b for b, character in enumerate(byte_characters())}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(
    documents: DataFrame, tokenizer: str, max_length: int, end_id: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every whole text and an ``end_id``, in pieces of at most ``max_length``.

    Longer texts are cut so that all pieces but the first are full. Returns the id column,
    ``piece`` (from 0), ``start`` (ids before it), ``length``, and ``ids`` as little-endian
    unsigned 32-bit numbers. A null text counts as empty: its one piece is the ``end_id``.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_level_encoding(tokenizer)
        special = list(encoding._special_tokens)
        for frame in frames:
            rows: dict[str, list] = {name: [] for name in ("id", "piece", "start", "length", "ids")}
            for key, whole in zip(frame["id"], frame["text"]):
                if len(whole) >= _LONG_SPACE and _has_long_space(whole):
                    ids = _library(tokenizer).encode(whole, add_special_tokens=False).ids
                elif any(token in whole for token in special):
                    ids = encoding.encode(whole, allowed_special="all")
                else:
                    ids = encoding.encode_ordinary(whole)
                ids.append(end_id)
                first = len(ids) % max_length or max_length
                for piece, end in enumerate(range(first, len(ids) + 1, max_length)):
                    start = max(0, end - max_length)
                    rows["id"].append(key)
                    rows["piece"].append(piece)
                    rows["start"].append(start)
                    rows["length"].append(end - start)
                    rows["ids"].append(np.array(ids[start:end], "<u4").tobytes())
            yield pd.DataFrame({name: pd.Series(v, dtype=object) for name, v in rows.items()})

    rows = documents.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length int, ids binary").withColumnRenamed("id", id)


def _fix_dominant(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Take out sets that are part of some best packing: ``(lengths, times)``. Changes ``counts``.

    A set with piece ``j`` dominates all others with ``j`` if their other pieces could be
    swapped, whole groups at a time, for larger ones of this set.
    """
    capacity, fixed = len(counts) - 1, []
    for j in range(capacity, 0, -1):
        while counts[j]:
            room = capacity - j
            counts[j] -= 1
            others = np.flatnonzero(counts)
            counts[j] += 1
            if not len(others) or others[0] > room:  # nothing fits beside it
                fixed.append(((j,), int(counts[j]) if others.size else 1))
                counts[j] -= fixed[-1][1]
                continue
            partner = int(others[np.searchsorted(others, room, "right") - 1])
            smallest = np.repeat(others[:3], np.minimum(counts[others[:3]], 3))[:3]
            best_pair = room + 1
            if partner < room and len(smallest) > 1 and smallest[:2].sum() <= room and smallest.sum() > room:
                # At most two fit beside it: does the best two fill more than the partner does?
                fitting = others[others <= room - others[0]]
                mates = others[np.searchsorted(others, room - fitting, "right") - 1]
                best_pair = int((fitting + mates).max())
            alone = len(smallest) < 2 or smallest[:2].sum() > room
            if not (partner == room or alone or best_pair <= partner):
                break
            times = int(counts[j] // 2 if partner == j else min(counts[j], counts[partner]))
            fixed.append(((j, partner), times))
            counts[j] -= times
            counts[partner] -= times
    return fixed


def _best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over equal sequences at once: ``(lengths, times)``."""
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = capacity - sum(lengths)
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((lengths, times))

    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                each = capacity // size
                if left >= each:
                    put((size,) * each, left // each)
                if left % each:
                    put((size,) * (left % each), 1)
                break
            room = rooms[at]
            lengths, times = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            used = min(times, left)
            if times > used:
                put(lengths, times - used)
            put((*lengths, size), used)
            left -= used
    return [group for groups in open_.values() for group in groups]


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold ``counts[n]`` pieces of each length ``n``: their lengths, and how many of each."""
    left = np.array(counts, np.int64)
    return _fix_dominant(left) + _best_fit(left)


def pack_pieces(pieces: DataFrame, max_length: int, order: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0) to every piece.

    Lengths are from 1 to ``max_length``. ``order`` names columns that tell pieces apart;
    pieces equal in them may swap places. Columns named like the new ones are replaced.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").withColumn("_part", F.spark_partition_id()).checkpoint()
    by_part = rows.groupBy("_part", length).agg(F.count("*").alias("_count")).checkpoint()
    counts = np.zeros(max_length + 1, np.int64)
    for row in by_part.groupBy(length).agg(F.sum("_count")).collect():  # a row for each length
        counts[row[0]] = row[1]

    # For each length, the numbers at which another place in the plan begins.
    begins: list[list[int]] = [[] for _ in counts]
    sequences: list[list[int]] = [[] for _ in counts]
    offsets: list[list[int]] = [[] for _ in counts]
    given, sequence = np.zeros_like(counts), 0
    for lengths, times in packing_plan(counts):
        offset = 0
        for size in lengths:
            begins[size].append(int(given[size]))
            sequences[size].append(sequence)
            offsets[size].append(offset)
            given[size] += times
            offset += size
        sequence += times
    table = [tuple(np.array(x, np.int64) for x in columns) for columns in zip(begins, sequences, offsets)]

    def place(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        size, number = sizes.to_numpy(np.int64), numbers.to_numpy(np.int64)
        found = np.zeros((2, len(size)), np.int64)
        for one in np.unique(size):
            here = np.flatnonzero(size == one)
            begin, first, offset = table[one]
            at = np.searchsorted(begin, number[here], "right") - 1
            found[:, here] = first[at] + number[here] - begin[at], offset[at]
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    # A length may have a large share of all pieces: they are numbered within each part.
    earlier = F.expr(f"coalesce(sum(_count) over (partition by `{length}` order by _part rows between unbounded preceding and 1 preceding), 0)")
    keys = ", ".join(f"`{name}`" for name in order)
    number = F.expr(f"row_number() over (partition by _part, `{length}` order by {keys}) - 1")
    numbered = rows.withColumn("_number", number).join(by_part.select("_part", length, earlier.alias("_earlier")), ["_part", length])
    at = F.pandas_udf(place, "sequence_id long, offset long")(F.col(length), F.col("_number") + F.col("_earlier"))
    names = [F.col(f"`{name}`") for name in rows.columns if name != "_part"]
    return numbered.withColumn("_at", at).select(*names, "_at.sequence_id", "_at.offset")
