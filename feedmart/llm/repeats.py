"""Stretches of words that repeat with a short period, such as loops in generated text.

A run is a stretch whose words recur every ``period`` words at least four times over, and
that no neighbouring word extends. Such a stretch without its first period equals itself
without its last one, and neither the words before nor those after the two copies agree: a
maximal pair. Conversely, a maximal pair whose distance is at most a third of its length is a run.

Maximal pairs are found in the tree of LCP intervals over a text's suffixes. Intervals are
joined bottom-up, the longest common prefixes first; positions that come together are a pair
where their left words, their class, differ. In a run the closest positions matter, so only
neighbours are compared and the work stays near-linear in the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.llm.characters import text_groups

# A run repeats its period at least so many times and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
# The two copies in a run's pair therefore share at least so many words.
_SHARED = 5


def _numbered(values: np.ndarray) -> np.ndarray:
    """Each value's place among the different values, ascending."""
    return np.unique(values, return_inverse=True)[1]


def _repeated_parts(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of the words that lie in a stretch of ``_SHARED`` words found twice in its text."""
    count = len(words) - _SHARED + 1
    if count < 2:
        return np.zeros(0, np.int64)
    mixed = owner.astype(np.uint64)
    stretch = mixed[:count]
    for i in range(_SHARED):
        stretch = (stretch ^ (stretch >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count].astype(np.uint64)
    again = pd.Series(stretch).duplicated(keep=False).to_numpy() & (owner[:count] == owner[_SHARED - 1 :])
    inside = np.zeros(len(words), bool)
    for i in range(_SHARED):
        inside[i : i + count] |= again
    return np.flatnonzero(inside)


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``symbols``, and how many symbols each suffix shares with the one before it."""
    n, width = len(symbols), 1
    ranks = [_numbered(symbols).astype(np.int32)]
    while ranks[-1].max() < n - 1:
        pairs = ranks[-1].astype(np.int64) * (n + 1)
        pairs[:-width] += ranks[-1][width:] + 1
        ranks.append(_numbered(pairs).astype(np.int32))
        width *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    shared = np.zeros(n, np.int64)
    for rank in reversed(ranks[:-1]):
        width //= 2
        one, other = order[:-1] + shared[1:], order[1:] + shared[1:]
        equal = np.flatnonzero(np.maximum(one, other) < n)
        equal = equal[rank[one[equal]] == rank[other[equal]]]
        shared[equal + 1] += width
    return order, shared


def _join_intervals(shared: list[int]) -> np.ndarray:
    """Join neighbouring suffixes into LCP intervals, longest prefixes first.

    At each step the smaller side moves to the larger one's list. Returns a row per step:
    the list (named after its first suffix), the range of suffixes moved, and the shared length.
    """
    steps: list[tuple[int, int, int, int]] = []
    open_: list[tuple[int, int, int]] = []  # first suffix, list, shared with the interval before

    def close(end: int, down_to: int) -> None:
        while len(open_) > 1 and open_[-1][2] > down_to:
            start, own, length = open_.pop()
            first, other, before = open_.pop()
            if end - start <= start - first:
                steps.append((other, start, end, length))
                open_.append((first, other, before))
            else:
                steps.append((own, first, start, length))
                open_.append((first, own, before))

    for suffix, length in enumerate(shared):
        if length < _SHARED:
            close(suffix, -1)
            open_.clear()
        else:
            close(suffix, length)
        open_.append((suffix, suffix, length))
    close(len(shared), -1)
    return np.array(steps, np.int64).reshape(-1, 4)


def _neighbours(lists: list[int], joined: list[int]) -> Iterator[tuple[int, int]]:
    """For every row, the next row on either side of its list that joined no later than it did."""
    waiting: list[int] = []
    for row, (of, length) in enumerate(zip(lists, joined)):
        while waiting and (lists[waiting[-1]] != of or joined[waiting[-1]] < length):
            earlier = waiting.pop()
            if lists[earlier] == of:
                yield earlier, row
        if waiting:
            yield row, waiting[-1]
        waiting.append(row)


def _runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, ordered; ``owner`` is the text of each word."""
    none = np.zeros((0, 3), np.int64)
    place = _repeated_parts(words, owner)
    if not len(place):
        return none
    # A symbol of its own ends every part, and equal words of different texts differ.
    ends = np.flatnonzero(np.diff(place, append=-1) != 1)
    symbols = _numbered(owner[place].astype(np.int64) * (int(words.max()) + 1) + words[place])
    symbols = np.insert(symbols, ends + 1, len(symbols) + np.arange(len(ends)))
    place = np.insert(place, ends + 1, -1)

    order, shared = _suffixes(symbols)
    steps = _join_intervals(shared.tolist())
    if not len(steps):
        return none
    sizes = steps[:, 2] - steps[:, 1]
    step = np.repeat(np.arange(len(steps)), sizes)
    moved = steps[step, 1] + np.arange(len(step)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.unique(steps[:, 0])
    lists = np.concatenate([steps[step, 0], first])
    at = order[np.concatenate([moved, first])]
    joined = np.concatenate([steps[step, 3], np.full(len(first), len(symbols))])
    step = np.concatenate([step, np.full(len(first), -1)])

    rows = np.lexsort((at, lists))
    lists, at, joined, step = lists[rows], at[rows], joined[rows], step[rows]
    pairs = np.fromiter(_neighbours(lists.tolist(), joined.tolist()), np.dtype((np.int64, 2)))
    one, other = pairs.T
    length, period = joined[one], np.abs(at[one] - at[other])
    start = np.minimum(at[one], at[other])
    left = np.concatenate([[-1], symbols])
    wanted = (step[one] != step[other]) & (length >= (MIN_REPEATS - 1) * period) & (length + period >= MIN_WORDS)
    wanted &= left[at[one]] != left[at[other]]
    found = np.stack([place[start[wanted]], (length + period)[wanted], period[wanted]], axis=1)
    # A stretch also repeats with multiples of its period: the smallest one counts.
    found = found[np.lexsort(found.T[::-1])]
    kept = np.ones(len(found), bool)
    kept[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[kept]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_repeats(text: Column) -> Column:
    """Runs of repeated words in a whole text, and the text with each run cut to its first period.

    Words stand between spaces and the control characters U+0009 to U+000D. Returns
    ``struct<runs array<struct<start long, length long, period long>>, collapsed string>``:
    runs by start (the number of a word, from 0), then period; ``collapsed`` holds the kept
    words with one space between them. A null or blank text has no runs and an empty
    ``collapsed``. A task works on one group of texts, or one longer text, at a time.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            columns: list[tuple] = []
            for begin, end in text_groups(texts):
                columns += _collapse(texts[begin:end])
            yield pd.DataFrame(columns, columns=["start", "length", "period", "collapsed"])

    found = F.pandas_udf(run, "start array<long>, length array<long>, period array<long>, collapsed string")(text)
    runs = F.arrays_zip(found["start"], found["length"], found["period"])
    return F.struct(runs.alias("runs"), found["collapsed"].alias("collapsed"))


def _collapse(texts: list[str]) -> list[tuple]:
    """Starts, lengths and periods of each text's runs, and its collapsed form."""
    # bytes.split() cuts exactly at the white space meant here, str.split() also elsewhere.
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    everything = np.empty(offsets[-1], object)
    everything[:] = [word for words in split for word in words]
    runs = _runs(pd.factorize(everything)[0], np.repeat(np.arange(len(split)), counts)) if len(everything) else np.zeros((0, 3), np.int64)
    cut = np.searchsorted(runs[:, 0], offsets)

    results = []
    for i, words in enumerate(split):
        own = runs[cut[i] : cut[i + 1]] - [offsets[i], 0, 0]
        if len(own):
            # +1 where a dropped stretch begins, -1 where it ends.
            dropped = np.bincount(own[:, 0] + own[:, 2], minlength=len(words) + 1)
            dropped -= np.bincount(own[:, 0] + own[:, 1], minlength=len(words) + 1)
            words = [word for word, gone in zip(words, np.cumsum(dropped)) if not gone]
        results.append((*own.T, b" ".join(words).decode("utf-8", "surrogatepass")))
    return results
