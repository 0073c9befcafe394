"""Quality rules whose cutoffs are certified on labelled documents.

Each rule scores a document (higher is worse) and rejects it from a cutoff
on.  Cutoffs are used only if exact binomial tests on labelled good documents
show that all of them together reject few, separately for every language.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, free_names, settled

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Of a language's good documents that the fixed rules keep, all others together may
# reject this share; the chance that they exceed it in any language is below ERROR.
FALSE_REJECTIONS = 0.02
ERROR = 0.05
# The part of ERROR held back for going on after a cutoff that failed its test.
RETRIES = 0.1
# Among certified cutoffs, one lost good document outweighs so many bad ones.
GOOD_WEIGHT = 10

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_echoes"]

# Each rule: a count, what it is a share of, and its cutoffs from lenient to strict.
RULES = {
    "symbols": ("n_symbols", "n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "capitals": ("n_capitals", "word_chars", (0.9, 0.7, 0.5, 0.3, 0.2, 0.15, 0.1)),
    "echoes": ("n_echoes", "n_words", (0.8, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "lines": ("n_dup_lines", "n_lines", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)),
}


def numbered_words(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    return pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)


def repeated_words(numbers: np.ndarray, window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more.

    Runs of 2n words get exact numbers from those of their two halves, so
    ``window`` is a power of two.
    """
    size = len(numbers)
    if size <= window:
        return 0
    span = 1
    while span < window:
        pairs = numbers[:-span] * (numbers.max() + 1) + numbers[span:]
        numbers = pd.factorize(pairs)[0].astype(np.int64)
        span *= 2
    starts = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    change = np.zeros(size + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The figures of ``COUNTS`` for one whole text; words end at ASCII white space."""
    text = text or ""
    numbers = numbered_words(text.encode().split())
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(numbers), len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(numbers), len(lines), sum(map(str.isupper, text)),
            int(np.count_nonzero(numbers[1:] == numbers[:-1])))


def counted(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    # Else a filter on the struct would count each text again for itself.
    return counts.asNondeterministic()(text)


def binomial_at_most(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    return math.fsum(math.exp(
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))


def best_cutoffs(rules: dict[str, tuple[float, ...]], good: pd.DataFrame, bad: pd.DataFrame,
                 share: float, level: float) -> dict[str, float | None]:
    """Each rule's best cutoff; together they provably reject at most ``share`` of good documents.

    ``good`` and ``bad`` tell for each rule how many of its cutoffs a labelled
    document reaches, which are the strictest, and in ``count`` how many such
    documents there are.  One set of cutoffs grows from the most lenient ones
    on, and every test is of the whole set, so the rules need no shares of
    their own.  Bad documents alone set the order.  A rule stops at its first
    failure; the others go on at a level so much lower that the chances of
    error add up to ``level`` at most, whichever tests fail.
    """
    total = int(good["count"].sum())
    level *= 1 - RETRIES
    steps = sorted(((reached, rule) for rule in rules for reached in {*bad[rule]} - {0}),
                   key=lambda step: -step[0])
    rejected = np.zeros(len(good), bool)
    best, most, stopped = dict.fromkeys(rules), dict.fromkeys(rules, 0), set()
    for reached, rule in steps:
        if rule in stopped:
            continue
        here = (good[rule] >= reached).to_numpy()
        lost = int(good["count"][rejected | here].sum())
        if lost > share * total or binomial_at_most(lost, total, share) > level:
            stopped.add(rule)
            level *= RETRIES / sum(map(len, rules.values()))
            continue
        rejected |= here
        gain = int(bad["count"][bad[rule] >= reached].sum()
                   - GOOD_WEIGHT * good["count"][here].sum())
        if gain > most[rule]:
            best[rule], most[rule] = rules[rule][-reached], gain
    return best


def languages_tested(good: np.ndarray, share: float, error: float) -> int:
    """How many languages have to divide ``error``, given each one's number of good documents.

    One with so few that no cutoff could pass takes no part of it.
    """
    n = 1
    while np.count_nonzero((1 - share) ** good <= (1 - RETRIES) * error / n) > n:
        n += 1
    return n


def language() -> Column:
    """The group that cutoffs are set for: a code of two or three letters.

    Anything else counts as an empty one, so there are 18,279 groups at most.
    """
    return F.when(F.col("lang").rlike("^[a-z]{2,3}$"), F.col("lang")).otherwise("").alias(
        "language")


def certified_cutoffs(counts: DataFrame, labels: DataFrame,
                      share: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """One row per language with each rule's cutoff, null where none can be certified.

    ``counts`` has ``doc_id``, ``language`` and ``COUNTS``.  A document
    labelled both ways counts as good; null labels are passed over.
    """
    kept = counts.where(~fails_fixed_rules(F.col("n_words"), F.col("n_repeat_words")))
    judged = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("good")))

    def level(rule: str) -> Column:
        count, of, cutoffs = RULES[rule]
        return sum((F.col(count) >= c * F.greatest(F.col(of), F.lit(1))).cast("int")
                   for c in cutoffs)

    found = settled(
        kept.join(judged, "doc_id").select("language", "good", *[level(r).alias(r) for r in RULES])
        .groupBy("language", "good", *RULES).count())
    good = found.where("good = 1").groupBy("language").agg(F.sum("count").alias("n")).toPandas()
    tests = languages_tested(good["n"].to_numpy(float), share, error)
    cutoffs = {rule: c for rule, (_, _, c) in RULES.items()}

    def certify(group: pd.DataFrame) -> pd.DataFrame:
        best = best_cutoffs(cutoffs, group[group["good"] == 1], group[group["good"] == 0],
                            share, error / tests)
        return pd.DataFrame([{"language": group["language"].iloc[0], **best}])

    return settled(found.groupBy("language").applyInPandas(
        certify, "language string, " + ", ".join(f"{r} double" for r in RULES)))


def fails_fixed_rules(words: Column, repeated: Column) -> Column:
    """Whether a document is very short or very repetitive."""
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def verdicts(counts: Column, cutoffs: Column) -> tuple[Column, Column]:
    """Whether the fixed rules fail a document, and whether all rules keep it.

    ``counts`` is a struct of ``COUNTS`` and ``cutoffs`` one of ``RULES``.  The
    fixed rules reject very short and very repetitive documents; the certified
    ones a document that reaches any cutoff of its language.
    """
    failed = fails_fixed_rules(counts["n_words"], counts["n_repeat_words"])
    kept = ~failed
    for rule, (count, of, _) in RULES.items():
        reached = counts[count] >= cutoffs[rule] * F.greatest(counts[of], F.lit(1))
        kept &= ~F.coalesce(reached, F.lit(False))
    return failed, kept


def with_cutoffs(docs: DataFrame, cutoffs: DataFrame, name: str, key: str) -> DataFrame:
    """Add the struct ``name`` of each row's cutoffs, looked up by language; ``key`` is scratch."""
    table = cutoffs.select(F.col("language").alias(key), F.struct(*RULES).alias(name))
    # A row for each language at most; texts must not move for it.
    return docs.join(F.broadcast(table), language() == F.col(key), "left").drop(key)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it.

    A null text has no words and is not kept, like an empty one.  Rows that
    repeat an id are each judged by their own text.
    """
    docs = corpus_table(spark, base, "documents", "doc_id", "lang", "text")
    counts = settled(docs.select("doc_id", "lang", counted(F.col("text")).alias("n")))
    labels = corpus_table(spark, base, "labels", "doc_id", "quality")
    cutoffs = certified_cutoffs(counts.select("doc_id", language(), "n.*"), labels)
    failed, kept = verdicts(F.col("n"), F.col("cut"))
    base_counts = COUNTS[:5]
    return with_cutoffs(counts, cutoffs, "cut", "key").select(
        "doc_id", *[f"n.{c}" for c in base_counts], failed.alias("base_failed"), kept.alias("kept"),
        *[f"n.{c}" for c in COUNTS if c not in base_counts])


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their own columns.

    Null and empty texts are too short to be kept; null languages share their cutoffs
    with all unknown ones.
    """
    # Cutoffs only need the counts of labelled documents.
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    counts = labelled.select("doc_id", language(), counted(F.col("text")).alias("n")).select(
        "doc_id", "language", "n.*")
    n, cut, key = free_names(docs, 3)
    judged = with_cutoffs(docs.withColumn(n, counted(F.col("text"))),
                          certified_cutoffs(counts, labels), cut, key)
    return judged.where(verdicts(F.col(n), F.col(cut))[1]).select(*docs.columns)
