"""BPE encoding and decoding of whole texts for vocabularies with word ends.

The vocabulary's words are lower-cased letters, single digits or runs of signs; white space
only separates them. The corpus's frequent words are looked up in a transducer, and any other
word is merged by the vocabulary's own rules, so the ids are always those of the vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.byte_level import byte_characters
from feedmart.llm.characters import text_groups
from feedmart.llm.lexicon import Lexicon

LEXICON_WORDS = 100_000
# Different chunks that a task counts before it passes the counts on.
COUNTED = 200_000
# Different chunks that a process remembers tokens of. Up to twice as many are held at a time.
REMEMBERED = 250_000
# Characters encoded at once: the more, the fewer chunks are looked up again.
ENCODED_CHARS = 2_000_000

_ENCODED = pa.struct([("n_tokens", pa.int64()), ("ids", pa.string()), ("tokens", pa.string())])

_SPACES = r"\t-\r \x85\xa0  -     　"
_NOT_SPACES = re.compile(f"[^{_SPACES}]+")
# str.split() also splits at these, which aren't white space to the vocabulary.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NOT_LATIN = re.compile("[ǰ-\U0010ffff]")


def _is_latin(text: str) -> bool:
    """Whether a text has only Latin letters that every version of Unicode treats alike."""
    return text.isascii() or not _NOT_LATIN.search(text)


class Vocabulary:
    """A ``tokenizers`` file of the kind described above."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        tokenizer = Tokenizer.from_file(path)
        self.merger = tokenizer.model
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer[0].pre_tokenize_str
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.tokens = {str(i): token for token, i in {**stored["model"]["vocab"], **self.special}.items()}
        # By id: the id as text, and the token.
        ids = [str(i) for i in range(max(map(int, self.tokens)) + 1)]
        self.names = pa.array(ids), pa.array([self.tokens.get(i, "") for i in ids])
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern.replace(r"\s", _SPACES))
        self._letters = dict(enumerate(byte_characters()))
        # Chunks in use move on to the newer part, so only those that are rare are forgotten.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        """The text, lower-cased, between white space; special tokens are chunks of their own."""
        if self._cut and self._cut.search(text):
            parts = self._cut.split(text)
            return [c for part in parts for c in ([part] if part in self.special else self._plain_chunks(part))]
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        lower = text.lower() if _is_latin(text) else self._normalise(text)
        return _NOT_SPACES.findall(lower) if _SEPARATORS.search(lower) else lower.split()

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk."""
        if _is_latin(chunk):
            return [chunk] if chunk.isalpha() else self._words.findall(chunk)
        return [word for word, _ in self._split(chunk)]

    def merge(self, word: str) -> list[int]:
        """Token ids of a word by the vocabulary's merges."""
        letters = word.encode("utf-8").decode("latin-1").translate(self._letters)
        return [token.id for token in self.merger.tokenize(letters)]

    def remember(self, chunks: list[str], lexicon: Lexicon) -> list[bytes]:
        """Token ids of different chunks, four bytes each."""
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        missing = [chunk for chunk in chunks if chunk not in known]
        known.update((chunk, older[chunk]) for chunk in missing if chunk in older)
        new = [chunk for chunk in missing if chunk not in older]
        split = [self.words(chunk) for chunk in new]
        words = list({word for part in split for word in part})
        found = lexicon.find([word.encode("utf-8") for word in words])
        ids = {word: array("i", self.merge(word) if one is None else one).tobytes() for word, one in zip(words, found)}
        known.update((chunk, ids[part[0]] if len(part) == 1 else b"".join([ids[word] for word in part])) for chunk, part in zip(new, split))
        known.update((chunk, array("i", [self.special[chunk]]).tobytes()) for chunk in self.special.keys() & new)
        return [known[chunk] for chunk in chunks]


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, read once in each Python process."""
    return Vocabulary(path)


def build_lexicon(texts: DataFrame, tokenizer: str, text: str = "text", words: int = LEXICON_WORDS) -> Lexicon:
    """Compile the most frequent words of all ``texts``, at most ``words`` of them.

    Words are taken in steps of about 5% of their number of occurrences; a step that would make
    too many is left out as a whole.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, chunks = vocabulary(tokenizer), Counter()

        def counted() -> pd.DataFrame:
            found = Counter()
            for chunk, times in chunks.items():
                for word in own.words(chunk) if chunk not in own.special else ():
                    found[word] += times
            chunks.clear()
            return pd.DataFrame({"word": pd.Series(list(found), dtype=object), "times": list(found.values())})

        for frame in frames:
            for one in frame["text"]:
                chunks.update(own.chunks(one))
                if len(chunks) > COUNTED:
                    yield counted()
        yield counted()

    counted = texts.select(F.col(text).alias("text")).dropna().mapInPandas(count, "word string, times long")
    total = counted.groupBy("word").agg(F.sum("times").alias("times")).withColumn("step", F.floor(F.log("times") * 20)).checkpoint()
    lowest, taken = None, 0
    for row in total.groupBy("step").count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > words:
            break
        lowest = row["step"]
    frequent = total.where(F.col("step") >= F.lit(lowest)).select("word").collect()
    own = vocabulary(tokenizer)
    return Lexicon({row["word"].encode("utf-8"): own.merge(row["word"]) for row in frequent})


def encode(text: Column, tokenizer: str, lexicon: Lexicon) -> Column:
    """Tokens of a whole text: ``struct<n_tokens long, ids string, tokens string>``.

    ``ids`` are decimal numbers with one space between them, ``tokens`` is what :func:`decode`
    makes of them. A null text counts as empty.
    """
    shared = SparkSession.active().sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(tokenizer)
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            groups = [_encoded(texts[start:stop], own, shared.value) for start, stop in text_groups(texts, ENCODED_CHARS)]
            yield pa.concat_arrays(groups) if groups else pa.array([], _ENCODED)

    return F.arrow_udf(run, "n_tokens long, ids string, tokens string")(text)


def _encoded(texts: list[str], own: Vocabulary, lexicon: Lexicon) -> pa.Array:
    """Tokens of some texts; each different chunk is looked up once and put in place by Arrow."""
    parts = [own.chunks(text) for text in texts]
    chunks = pa.array([chunk for part in parts for chunk in part], pa.string()).dictionary_encode()
    known, places = own.remember(chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), lexicon), chunks.indices.to_numpy()
    lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
    counts = lengths[places]
    ends = np.concatenate([[0], np.cumsum(counts)])
    # Where each token of the texts is among the tokens of the different chunks.
    tokens = np.repeat((np.cumsum(lengths) - lengths)[places] - ends[:-1], counts) + np.arange(ends[-1])
    ids = pa.array(np.frombuffer(b"".join(known), np.int32)[tokens])
    borders = ends[np.cumsum([0, *map(len, parts)])]
    joined = [pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), names.take(ids)), " ") for names in own.names]
    return pa.StructArray.from_arrays([pa.array(np.diff(borders)), *joined], fields=list(_ENCODED))


def decode(ids: Column, tokenizer: str) -> Column:
    """The tokens of ``ids`` (as written by ``encode``) with one space between them.

    The vocabulary has no decoder that would join them into words. Special tokens are kept.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = vocabulary(tokenizer).tokens.__getitem__
        for batch in batches:
            yield pd.Series([" ".join(map(token, one.split())) for one in batch.fillna("")], dtype=object)

    return F.pandas_udf(run, "string")(ids)
