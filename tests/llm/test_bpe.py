"""Encoding and decoding against the library that owns the vocabulary."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pursefit.llm.bpe import codec, encoded, token_digests
from pursefit.llm.packing import token_ids
from pursefit.llm.words import Known, vocabulary_path

LIBRARY = Tokenizer.from_file(vocabulary_path())
PARTS = ["a", "aa", "the", "ing", "'s", "'", "'re", "7", "É", "Σ", "İ", "é", "中", " ", "\n",
         "\x1c", "\x85", "\xa0", "!", "...", "😀", "<|endoftext|>", "<|", "|>", "ß", "ﬁ", "²", "\x00"]


def expected(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PARTS), max_size=14).map("".join)))
def test_equal_to_the_library(text):
    ids, decoded = codec(vocabulary_path()).both(text)
    assert (np.frombuffer(ids, "<u4").tolist(), decoded) == expected(text)


def test_long_words_and_repeats():
    for text in ("a" * 5000, "ab" * 3000, "thethe" * 500, "!?" * 999, "x" * 64 + " " + "x" * 65):
        assert codec(vocabulary_path()).encode(text) == expected(text)[0]


def test_full_store_turns_new_words_away_and_starts_again():
    store = Known(2)
    assert [store.keep(w, len(w)) for w in ("a", "bb", "ccc")] == [1, 2, 3]
    assert {*store} == {"a", "bb"}
    for i in range(40):
        store.keep(f"w{i}", 0)
    assert len(store) == 0


def test_tables(spark, tmp_path):
    rows = [(1, "Hello World's end"), (2, None), (None, ""), (1, "Hello World's end"), (3, "É" * 900)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["ids_sha256"], r["decoded_sha256"])
                 for r in token_digests(spark, str(tmp_path)).collect())
    want = []
    for i, text in rows:
        ids, decoded = expected(text or "")
        want.append((i or 0, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest()))
    assert got == sorted(want)
    both = docs.where("doc_id = 3").select(encoded(F.col("text"), vocabulary_path()).alias("e"))
    assert (both.first()["e"]["ids"], both.first()["e"]["decoded"]) == expected("É" * 900)
    assert docs.limit(0).select(encoded(F.col("text"), vocabulary_path())).count() == 0


def test_every_character_that_takes_the_short_way():
    own, packed = codec(vocabulary_path()), token_ids(vocabulary_path())
    for char in map(chr, range(0x260)):
        for text in (char, f"a{char}b", f"the{char} {char}ing"):
            ids = expected(text)[0]
            assert own.encode(text) == ids, repr(text)
            assert np.frombuffer(packed.of(text), "<u4").tolist() == ids, repr(text)
