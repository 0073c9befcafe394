"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

Two neighbouring tokens can stand together in an encoding only if no merge
would ever have joined across their border.  With that test each prefix of a
word has exactly one possible last token, so one pass over the word stores
it for every prefix, and following it back from the end gives the ids that
applying the merges one by one would give.
"""

from __future__ import annotations

import functools
import hashlib
import json

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table
from pursefit.llm.words import Known, WordSplitter, spelled, vocabulary_path

CACHED_WORDS = 300_000


class PrefixEncoder:
    """Encodes one word at a time with the merges of the vocabulary in ``path``.

    Inside, a word's end mark is one character, so a token's length is the
    number of characters that it covers.
    """

    END = "\n"

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        mark = model["end_of_word_suffix"]

        def inner(token: str) -> str:
            return token.removesuffix(mark) + self.END if token.endswith(mark) else token

        self.token = {i: t for t, i in model["vocab"].items()}
        ids = {inner(t): i for t, i in model["vocab"].items()}
        self.merged: dict[tuple[int, int], int] = {}   # pair of ids -> when it merges
        self.parts: dict[int, tuple[int, int, int]] = {}   # id -> when made, and of what
        self.size = {i: len(t) for t, i in ids.items()}
        made = {i for t, i in ids.items() if len(t.removesuffix(self.END)) == 1}
        for when, (left, right) in enumerate(model["merges"]):
            a, b = ids[inner(left)], ids[inner(right)]
            self.merged[a, b] = when
        for when, (left, right) in enumerate(model["merges"]):
            a, b, c = ids[inner(left)], ids[inner(right)], ids[inner(left) + inner(right)]
            # A token counts only if encoding its own letters gives it back.
            if a in made and b in made and c not in made and self.compatible(a, b, when):
                made.add(c)
                self.parts[c] = (when, a, b)
        self.matches = ahocorasick.Automaton()
        for text, i in ids.items():
            if i in made:
                self.matches.add_word(text, i)
        self.matches.make_automaton()
        self._fits: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge up to ``before`` joins the end of ``left`` to the start of ``right``.

        Undoes the two tokens' merges from the last to the first, looking
        each time at the pair that met at the border just then.  Of equal
        merges the one further left comes first.
        """
        left_first = False
        while True:
            joined = self.merged.get((left, right), float("inf"))
            if joined < before or joined == before and left_first:
                return False
            made_left = self.parts.get(left, (-1,))[0]
            made_right = self.parts.get(right, (-1,))[0]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left, left_first = made_left, self.parts[left][2], False
            else:
                before, right, left_first = made_right, self.parts[right][1], True

    def encode(self, word: str) -> list[int]:
        """The ids of a word of single-character bytes (``words.spelled``)."""
        last: list[int | None] = [None] * (len(word) + 2)
        fits = self._fits
        for end, token in self.matches.iter(word + self.END):
            start = end + 1 - self.size[token]
            if start:
                previous = last[start]
                if previous is None:
                    continue
                pair = (previous, token)
                ok = fits.get(pair)
                if ok is None:
                    if len(fits) >= 2 * CACHED_WORDS:
                        fits.clear()
                    ok = fits[pair] = self.compatible(previous, token)
                if not ok:
                    continue
            last[end + 1] = token
        ids = []
        at = len(word) + 1
        while at:
            ids.append(last[at])
            at -= self.size[last[at]]
        return ids[::-1]


class Codec(Known):
    """Ids (little-endian bytes) and decoded text of each word.

    The vocabulary has no decoder of its own, so decoded tokens are joined by
    spaces, word-end marks included.
    """

    def __init__(self, path: str) -> None:
        super().__init__(CACHED_WORDS)
        self.splitter = WordSplitter(path)
        self.encoder = PrefixEncoder(path)
        self.special = self.splitter.special
        self.token = self.encoder.token | {i: t for t, i in self.special.items()}

    def __missing__(self, word: str) -> tuple[bytes, str]:
        ids = [self.special[word]] if word in self.special else \
            self.encoder.encode(spelled(word))
        found = np.array(ids, "<u4").tobytes(), self.decode(ids)
        return self.keep(word, found)

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.token[i] for i in ids])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.both(text)[0], "<u4").tolist()

    def both(self, text: str) -> tuple[bytes, str]:
        """The ids of ``text`` as bytes, and the text that they decode to."""
        pairs = [self[w] for w in self.splitter.words(text)]
        return b"".join([i for i, _ in pairs]), " ".join([t for _, t in pairs])


@functools.cache
def codec(path: str) -> Codec:
    return Codec(path)


def encoded(text: Column, vocabulary: str) -> Column:
    """A struct of the token ``ids`` of a text and the text ``decoded`` from them.

    A null text is an empty one and has no ids.
    """
    @F.pandas_udf("ids array<int>, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        both = [codec(vocabulary).both(t or "") for t in texts]
        return pd.DataFrame({"ids": [np.frombuffer(i, "<u4").astype("i4") for i, _ in both],
                             "decoded": [t for _, t in both]})

    return encode(text)


def encoded_digests(text: Column, vocabulary: str) -> Column:
    """Like :func:`encoded`, but only the token count and digests leave the task."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids, decoded = codec(vocabulary).both(text or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def token_digests(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    A null text is an empty one, without tokens; rows that repeat an id are
    each answered.
    """
    docs = corpus_table(spark, base, "documents", "doc_id", "text")
    digests = encoded_digests(F.col("text"), vocabulary_path(vocabulary))
    return docs.select("doc_id", digests.alias("d")).select("doc_id", "d.*")
