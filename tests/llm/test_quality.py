"""Text counts, exact binomial tests and certified cutoffs."""

from __future__ import annotations

import random
import re
from math import comb

import numpy as np
import pandas as pd
import pytest

from pursefit.llm.quality import (
    COUNTS, RULES, best_cutoffs, binomial_at_most, good_documents, languages_tested,
    numbered_words, quality_verdicts, repeated_words, text_counts,
)

WORD = r"[^\x20\x09-\x0D]+"


def brute_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    dups = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            dups, len(inside))


@pytest.mark.parametrize("text", [
    None, "", " \n\t", "a b\na b\n\n \na b ", "é\xa0# x\r\ny ||| <z>", "w " * 8, "w " * 9, "w " * 40])
def test_counts_of_odd_texts(text):
    assert text_counts(text)[:5] == brute_counts(text)


def test_counts_of_random_texts():
    rng = random.Random(1)
    for _ in range(200):
        part = rng.choices("abc", k=rng.randrange(4, 14))
        text = "".join(w + rng.choice([" ", "\n", "  "])
                       for w in part + rng.choices("abcdef", k=rng.randrange(9)) + part)
        assert text_counts(text)[:5] == brute_counts(text)
    assert repeated_words(numbered_words([b"x"] * 20_000)) == 20_000


def test_binomial_tail_is_exact():
    for k, n, p in [(0, 10, .1), (3, 40, .05), (7, 30, .5)]:
        exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert binomial_at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


def certified_cutoff(cutoffs, good, bad, share, level):
    """The cutoff of a single rule; ``good[n]`` and ``bad[n]`` documents reach n cutoffs."""
    def reached(counts):
        frame = pd.DataFrame({"rule": range(len(counts)), "count": counts})
        return frame[frame["count"] > 0]
    return best_cutoffs({"rule": cutoffs}, reached(good), reached(bad), share, level)["rule"]


def test_cutoff_needs_evidence_and_stops_at_the_first_failure():
    cutoffs = (.9, .5, .1)
    good, bad = np.array([2000, 0, 0, 0]), np.array([0, 9, 50, 5])
    assert certified_cutoff(cutoffs, good, bad, .005, .01) == .1
    assert certified_cutoff(cutoffs, good // 10, bad, .005, .01) is None
    assert certified_cutoff(cutoffs, np.array([2000, 90, 0, 0]), bad, .005, .01) == .5
    assert certified_cutoff(cutoffs, np.array([2000, 0, 90, 0]), bad, .005, .01) == .9
    assert certified_cutoff(cutoffs, good, bad * 0, .005, .01) is None


def test_rules_share_one_allowance_and_one_failure_leaves_the_others():
    rules = {"a": (.9, .5), "b": (.8, .4), "c": (.7, .3)}
    columns = [*rules, "count"]
    bad = pd.DataFrame([(2, 0, 0, 9), (0, 2, 0, 9), (0, 0, 1, 9)], columns=columns)
    few = pd.DataFrame([(0, 0, 0, 230)], columns=columns)
    assert best_cutoffs(rules, few, bad, .02, .0125) == {"a": .9, "b": .8, "c": .3}
    many = pd.DataFrame([(0, 0, 0, 1900), (2, 0, 0, 100)], columns=columns)
    assert best_cutoffs(rules, many, bad, .02, .0125) == {"a": None, "b": .8, "c": .3}
    # Each loses under 2 % of the good documents, but all together would lose more.
    each = pd.DataFrame([(0, 0, 0, 9700), (2, 0, 0, 100), (0, 2, 0, 100), (0, 0, 1, 100)],
                        columns=columns)
    bad["count"] = 9000
    assert best_cutoffs(rules, each, bad, .02, .0125) == {"a": .9, "b": None, "c": None}


def test_languages_without_enough_labels_take_no_part_of_the_error():
    assert languages_tested(np.array([]), .02, .05) == 1
    assert languages_tested(np.array([2000, 30, 30]), .02, .05) == 1
    assert languages_tested(np.array([2000, 500, 500, 300, 9]), .02, .05) == 4


def test_a_language_with_few_labels_gets_certified_rules(spark):
    """Texts made up for the test: plain words, and words with symbols that are labelled bad."""
    rng = random.Random(3)
    words = [f"wort{i}" for i in range(500)]
    docs = [(i, " ".join(w + "##" * (i % 6 == 0) for w in rng.choices(words, k=30)),
             "de" if i < 360 else "en") for i in range(720)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(720) if i % 12],
                                   "doc_id long, quality int")
    kept = {r["doc_id"] for r in good_documents(docs, labels).select("doc_id").collect()}
    assert kept == {i for i in range(720) if i % 6}


def test_certified_rules_reject_few_good_documents(spark, tmp_path):
    """Texts made up for the test: plain words, and words with symbols that are labelled bad."""
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    rows, labels = [], []
    for i in range(4000):
        bad = i % 5 == 0
        text = " ".join(w + ("###" if bad else "") for w in rng.choices(words, k=30))
        rows.append((i, text, "en" if i % 2 else None, "s"))
        if i % 10 < 9:
            labels.append((i, int(not bad), 0))
    rows += [(9000, None, "en", "s"), (9001, "", "xx", None), (None, "w " * 50, "en", "s"), rows[1]]
    labels += [(None, 1, 0), (1, None, None), labels[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marks.write.parquet(f"{tmp_path}/labels.parquet")
    got = quality_verdicts(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and {*COUNTS} <= {*got[0].asDict()}
    assert all(r["kept"] == (r["doc_id"] % 5 != 0) for r in got if r["doc_id"] in range(9000))
    assert {r["doc_id"]: r["kept"] for r in got if r["doc_id"] not in range(9000)} == {
        9000: False, 9001: False, None: False}
    kept = good_documents(docs, marks)
    assert kept.columns == docs.columns and kept.count() == 3201
    # Without labels only the fixed rules reject.
    assert good_documents(docs, marks.limit(0)).count() == 4001
    assert good_documents(docs.limit(0), marks).count() == 0
    assert len(RULES) == 4
