"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence is bound into one
vector by multiplying its letters' vectors, each rotated by its place in the sequence. The
sum of a text's sequence vectors is the text's profile; the sum over all texts of a language
is that language's prototype. A text gets the language whose prototype has the largest
cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.characters import letters, text_groups
from feedmart.llm.sums import PARTS_SCHEMA, add_parts, parts_frame

DIMENSIONS = 1024
UNDETERMINED = "und"
_SLOTS = 128  # letters share this many random vectors; Latin letters have their own
# Different sequences whose vectors and counts are in memory at a time.
_SLICE = 4_096


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and their prototypes, scaled to length 1."""

    languages: list[str]
    prototypes: np.ndarray


@cache
def _letter_vectors() -> np.ndarray:
    """A random vector for each letter slot; slot 0, the gap between words, has one too."""
    draws = np.random.default_rng(20).integers(0, 2, (_SLOTS, DIMENSIONS), np.int8)
    return draws * np.int8(2) - np.int8(1)


def _sequence_vectors(sequences: np.ndarray) -> np.ndarray:
    vectors = _letter_vectors()
    first, second, third = sequences // _SLOTS**2, sequences // _SLOTS % _SLOTS, sequences % _SLOTS
    bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
    return bound.astype(np.float32)


def _profiles(texts: list[str], group: np.ndarray, groups: int) -> np.ndarray:
    """The summed sequence vectors of each group of texts; ``group`` has each text's number.

    Sequences are counted and multiplied a slice at a time, however many a script has.
    """
    codes, owner = letters(texts)
    slots = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 101)
    slots[codes == 0] = 0
    slots = slots.astype(np.int32)
    middle = np.flatnonzero(slots[1:-1]) + 1
    found = (slots[middle - 1] * _SLOTS + slots[middle]) * _SLOTS + slots[middle + 1]
    of = group[owner[middle]]
    used = np.flatnonzero(np.bincount(found, minlength=_SLOTS**3))
    number = np.zeros(_SLOTS**3, np.int32)
    number[used] = np.arange(len(used))
    if len(used) > _SLICE:
        order = np.argsort(found)
        found, of = found[order], of[order]
    profiles = np.zeros((groups, DIMENSIONS))
    for start in range(0, len(used), _SLICE):
        part = used[start : start + _SLICE]
        begin, end = (0, len(found)) if len(used) <= _SLICE else np.searchsorted(found, [part[0], part[-1] + 1])
        cells = of[begin:end].astype(np.int64) * len(part) + number[found[begin:end]] - start
        counts = np.bincount(cells, minlength=groups * len(part)).reshape(groups, -1)
        profiles += counts.astype(np.float32) @ _sequence_vectors(part)
    return profiles


def _language_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for frame in frames:
        texts, languages = frame["text"].tolist(), frame["language"].to_numpy()
        for start, stop in text_groups(texts):
            names, group = np.unique(languages[start:stop].astype(str), return_inverse=True)
            for name, profile in zip(names.tolist(), _profiles(texts[start:stop], group, len(names))):
                sums[name] = sums.get(name, 0) + profile
    yield parts_frame(sums)


def fit_languages(examples: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Sum the profiles of all ``examples`` into one prototype for each language.

    Rows without text or language are left out. With no row left, the model knows no
    language and calls every text undetermined.
    """
    rows = examples.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sums = add_parts(rows.mapInPandas(_language_sums, PARTS_SCHEMA))
    known = sorted(name for name, total in sums.items() if np.any(total))
    prototypes = [sums[name] / np.linalg.norm(sums[name]) for name in known]
    return LanguageModel(known, np.array(prototypes, np.float32).reshape(len(known), DIMENSIONS))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """The language of a text as ``struct<language string, score double>``.

    ``score`` is the cosine between the text's profile and the language's prototype, at
    least 0. A text that is null or has no letter is ``und`` with score 0. Of languages with
    equal cosines, the first in alphabetical order is taken.
    """

    def judge(texts: pd.Series) -> pd.DataFrame:
        whole = texts.fillna("").tolist()
        languages, scores = [UNDETERMINED] * len(whole), np.zeros(len(whole))
        for start, stop in text_groups(whole) if model.languages else ():
            profiles = _profiles(whole[start:stop], np.arange(stop - start), stop - start)
            length = np.linalg.norm(profiles, axis=1)
            cosines = profiles @ model.prototypes.T / np.maximum(length, 1e-9)[:, None]
            best = cosines.argmax(axis=1)
            for i in np.flatnonzero(length):
                languages[start + i] = model.languages[best[i]]
                scores[start + i] = min(max(float(cosines[i, best[i]]), 0.0), 1.0)
        return pd.DataFrame({"language": pd.Series(languages, dtype=object), "score": scores})

    return F.pandas_udf(judge, "language string, score double")(text)
