"""Removal of long passages that already occur earlier in the corpus.

A byte goes if any string of 100 bytes that covers it starts earlier too.
Comparing all such strings would move the corpus many times over, so the
work is done in two steps, both exact:

1. Every 100-byte string picks an anchor, the 50-byte string inside it with
   the least hash.  Neighbouring strings mostly pick the same one, so a text
   falls into short stretches of strings with one anchor.  Equal strings pick
   equal anchors: only stretches whose anchor occurs again can hold repeats,
   and a stretch that occurs earlier as a whole holds nothing else.
2. The strings of the few stretches left, where a passage begins or ends, are
   compared one by one.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, settled

LENGTH = 100
ANCHOR = 50
BYTES_AT_ONCE = 1 << 20

# Passages that occur in so many of every SAMPLE-th text are dealt out differently.  There are
# at most COMMON of them; any others go the usual way, which only takes a task longer.
SAMPLE, OFTEN, COMMON = 64, 500, 10_000

# A stretch's place packs its first byte, 16 bits that tell texts of one id apart, how many
# strings it has, and whether an earlier equal one is known already.
START_SHIFT, TAG_SHIFT, LOST = 24, 8, 128

KEY = ["doc", "tag"]

# Null ids come after all others.
LAST_ID = (1 << 63) - 1


def _u8(value: int) -> np.uint64:
    return np.uint64(value % (1 << 64))


@functools.cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(BYTES_AT_ONCE + LENGTH, _u8(base))
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _u8(33))) * _u8(0xFF51AFD7ED558CCD)
    return x ^ (x >> _u8(29))


class Hashes:
    """Hashes of any substring of ``data`` (at most ``BYTES_AT_ONCE`` bytes and a string)."""

    def __init__(self, data: bytes) -> None:
        values = BYTE_VALUES[np.frombuffer(data, np.uint8)]
        self.before = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _powers(BASE)[:len(data)], out=self.before[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _powers(pow(BASE, -1, 1 << 64))[starts]
        return _mixed((self.before[ends] - self.before[starts]) * shift)


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """(first string, number of strings, anchor hash, hash of all bytes) of each stretch."""
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    # The least hash, and of equal ones the first, whose position is in the low bits.
    low = _u8((1 << 21) - 1)
    least = anchors & ~low | at.astype(np.uint64)
    span, wanted = 1, LENGTH - ANCHOR + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    picked = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(picked, prepend=-1))
    count = np.diff(first, append=strings)
    whole = hashes.of(first, first + count + LENGTH - 1)
    return first, count, anchors[picked[first]], _mixed(whole + count.astype(np.uint64))


def parts(text: bytes) -> Iterator[tuple[int, bytes]]:
    """A text cut so that each of its 100-byte strings lies in exactly one part."""
    for start in range(0, max(1, len(text) - LENGTH + 1), BYTES_AT_ONCE):
        yield start, text[start:start + BYTES_AT_ONCE + LENGTH - 1]


def text_tag(text: bytes) -> int:
    """16 bits that tell texts of one id apart, as ``tag_of`` gives them."""
    return zlib.crc32(text) & 0xFFFF


def tag_of(text: Column) -> Column:
    text = F.coalesce(text, F.lit("")).cast("binary")
    return F.crc32(text).bitwiseAND(F.lit(0xFFFF))


def known_repeats(place: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which rows have an equal row before them, by the last key and then by place."""
    order = np.lexsort((place, *keys[::-1]))
    same = np.ones(len(order), bool)
    same[:1] = False
    for key in keys[:-1]:
        same[1:] &= key[order][1:] == key[order][:-1]
    own, start = keys[-1][order], place[order] >> START_SHIFT
    # Rows at the first row's own place are that same string, not a later one.
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    lost = np.empty(len(order), bool)
    lost[order] = (own != own[first]) | (start != start[first])
    return lost


def spread(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A key of its own for each row that is decided already, so these go to any task."""
    return _mixed(doc.view("u8") * _u8(BASE) + place.view("u8")).view("i8")


def _find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for doc, text in zip(batch["doc"], batch["text"]):
            text = (text or "").encode()
            tag = text_tag(text) << TAG_SHIFT
            for start, part in parts(text):
                first, count, anchor, whole = stretches(part)
                # Anchors that agree in 48 bits by chance only cause strings to be compared.
                found.append((np.full(len(first), doc), (first + start << START_SHIFT) + tag + count,
                              (anchor >> _u8(16)).view("i8"), whole.view("i8")))
        doc, place, anchor, whole = map(np.concatenate, zip(*found))
        # Only the first of a batch's equal stretches competes with other batches, so a
        # passage in very many documents sends few rows to the task that compares it.
        lost = known_repeats(place, anchor, whole, doc)
        place[lost] += LOST
        anchor[lost] = spread(doc[lost], place[lost])
        yield pd.DataFrame({"doc": doc, "place": place, "anchor": anchor, "whole": whole})


def _after_first(*keys: str) -> Column:
    """Whether an equal row has an earlier id or an earlier start in the same id."""
    spot = F.struct("doc", F.shiftright("place", START_SHIFT).alias("start"))
    return spot > F.first(spot).over(Window.partitionBy(*keys).orderBy("doc", "place"))


def found_stretches(texts: DataFrame) -> DataFrame:
    return texts.mapInPandas(_find_stretches, "doc long, place long, anchor long, whole long")


def common_anchors(texts: DataFrame) -> DataFrame:
    """Anchors of passages that very many texts hold in differing surroundings."""
    some = F.pmod(F.xxhash64("doc", "text"), F.lit(SAMPLE)) == 0
    return (found_stretches(texts.where(some)).where(F.col("place").bitwiseAND(F.lit(LOST)) == 0)
            .groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                   F.max("whole").alias("high"))
            .where((F.col("n") >= OFTEN) & (F.col("low") != F.col("high")))
            .orderBy(F.desc("n"), "anchor").limit(COMMON)
            .select("anchor", F.lit(True).alias("common")))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Per ``doc`` and ``tag`` the places of stretches that repeat as a whole, and of those to look into."""
    # A common anchor is known to vary, so its stretches only have to meet their equals.
    rows = found_stretches(texts).join(F.broadcast(common_anchors(texts)), "anchor", "left").select(
        "doc", "place", "whole", "common",
        F.when(F.col("common"), F.xxhash64("anchor", "whole")).otherwise(F.col("anchor"))
        .alias("anchor"))
    # All of an anchor's stretches are in one partition, sorted for both windows.
    around = Window.partitionBy("anchor")
    judged = rows.repartition("anchor").select(
        "doc", "place",
        (F.col("place").bitwiseAND(F.lit(LOST)) != 0).alias("lost"),
        _after_first("anchor", "whole").alias("later"),
        (F.col("common").isNotNull()
         | (F.min("whole").over(around) != F.max("whole").over(around))).alias("varied"))
    whole = F.col("lost") | F.col("later")
    return settled(judged.where(whole | F.col("varied")).groupBy("doc", _tag()).agg(
        F.collect_list(F.when(whole, F.col("place"))).alias("whole"),
        F.collect_list(F.when(~whole, F.col("place"))).alias("open")))


def _tag() -> Column:
    """The tag that a place holds."""
    return F.shiftright("place", TAG_SHIFT).bitwiseAND(F.lit(0xFFFF)).alias("tag")


def _open_strings(docs: pd.Series, texts: pd.Series, places: pd.Series) -> pd.Series:
    """The hash and place of every string in the stretches to look into."""
    hashed, at = [], []
    for text, wanted in zip(texts, places):
        text = (text or "").encode()
        tag = text_tag(text)
        wanted = np.sort(np.array([p for p in wanted if p >> TAG_SHIFT & 0xFFFF == tag], "i8"))
        starts = np.repeat(wanted >> START_SHIFT, wanted & LOST - 1)
        runs = np.cumsum(wanted & LOST - 1)
        starts += np.arange(len(starts)) - np.repeat(runs - (wanted & LOST - 1), wanted & LOST - 1)
        found = [np.empty(0, np.uint64)]
        for start, part in parts(text):
            own = starts[(starts >= start) & (starts < start + BYTES_AT_ONCE)] - start
            if len(own):
                found.append(Hashes(part).of(own, own + LENGTH))
        hashed.append(np.concatenate(found).view("i8"))
        at.append((starts << START_SHIFT) + (tag << TAG_SHIFT))
    sizes = [len(h) for h in hashed]
    if not sum(sizes):
        return pd.Series([[] for _ in sizes], dtype=object)
    string, place = np.concatenate(hashed), np.concatenate(at)
    doc = np.repeat(docs.to_numpy(), sizes)
    lost = known_repeats(place, string, doc)
    string[lost] = spread(doc[lost], place[lost])
    rows = pd.DataFrame({"string": string, "place": place, "lost": lost}).to_dict("records")
    ends = np.cumsum(sizes)
    return pd.Series([rows[end - n:end] for end, n in zip(ends, sizes)], dtype=object)


def repeated_strings(texts: DataFrame, stretched: DataFrame) -> DataFrame:
    """Per ``doc`` and ``tag`` the places of single strings that start earlier too."""
    strings = F.pandas_udf(
        _open_strings, "array<struct<string: bigint, place: bigint, lost: boolean>>")
    rows = (texts.join(stretched.where(F.size("open") > 0).select("doc", "tag", "open"), KEY)
            .select("doc", F.inline(strings("doc", "text", "open"))))
    judged = rows.select("doc", "place", (F.col("lost") | _after_first("string")).alias("later"))
    return judged.where("later").groupBy("doc", _tag()).agg(F.collect_list("place").alias("single"))


def removed_bytes(text: bytes, whole: np.ndarray | None, single: np.ndarray | None) -> np.ndarray:
    """A mask of the bytes of ``text`` that repeated strings cover."""
    tag = text_tag(text)
    change = np.zeros(len(text) + 1, np.int64)
    for places in (whole, single):
        places = np.array([] if places is None else places, "i8")
        places = places[places >> TAG_SHIFT & 0xFFFF == tag]
        start = places >> START_SHIFT
        np.add.at(change, start, 1)
        np.add.at(change, start + np.maximum(places & LOST - 1, 1) - 1 + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """``doc``, the id that texts are ordered by, ``tag`` and ``text``, with ``columns`` beside them."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
                       tag_of(F.col("text")).alias("tag"), "text", *columns)


def with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``whole`` and ``single``, the places of repeated strings in each ``text``.

    Takes the result of :func:`keyed`.  Without further columns the texts are
    shuffled once and serve both joins.

    Texts are ordered by ``doc_id``, nulls last.  Rows that share an id are
    judged against other ids and against earlier starts in any of them, so a
    row given twice does not lose its text.  Null texts are empty ones.
    """
    texts = rows.select(*KEY, "text")
    stretched = repeated_stretches(texts)
    return (rows.join(stretched.select(*KEY, "whole"), KEY, "left")
            .join(repeated_strings(texts, stretched), KEY, "left"))


def _removal_summary(texts: pd.Series, whole: pd.Series, single: pd.Series) -> pd.DataFrame:
    rows = []
    for text, *places in zip(texts, whole, single):
        text = (text or "").encode()
        gone = removed_bytes(text, *places)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        rows.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                     hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _kept_text(texts: pd.Series, whole: pd.Series, single: pd.Series) -> pd.Series:
    """What is left of each text; a character that lost some of its bytes goes whole."""
    return pd.Series([None if text is None else np.frombuffer(text.encode(), np.uint8)[
        ~removed_bytes(text.encode(), *places)].tobytes().decode(errors="ignore")
        for text, *places in zip(texts, whole, single)], dtype=object)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns stay.

    Null texts stay null.
    """
    own = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("own")
    cut = with_repeats(keyed(docs, own)).withColumn(
        "kept", F.pandas_udf(_kept_text, "string")("text", "whole", "single"))
    return cut.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"own.{c}").alias(c)
                        for c in docs.columns])


def repeat_removals(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    docs = corpus_table(spark, base, "documents", "doc_id", "text")
    summary = F.pandas_udf(
        _removal_summary, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return (with_repeats(keyed(docs))
            .select(F.when(F.col("doc") != LAST_ID, F.col("doc")).alias("doc_id"),
                    summary("text", "whole", "single").alias("r"))
            .select("doc_id", "r.*"))
