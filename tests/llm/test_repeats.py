"""Removal of repeated passages against a comparison of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from pursefit.llm import repeats
from pursefit.llm.repeats import LENGTH, repeat_removals, stretches, without_repeats


def brute(rows):
    """(doc_id, n_bytes, n_removed, n_spans, sha256) by looking every string up."""
    seen = {}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc, text in order:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            spot = (doc is None, doc or 0, i)
            key = data[i:i + LENGTH]
            seen[key] = min(seen.get(key, spot), spot)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LENGTH + 1):
            if seen[data[i:i + LENGTH]] < (doc is None, doc or 0, i):
                gone[i:i + LENGTH] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc or -1, len(data), int(gone.sum()), spans,
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)

    def words(n):
        return " ".join("".join(rng.choices("abcdéß", k=rng.randint(1, 9))) for _ in range(n))

    shared = [words(40) for _ in range(6)] + ["ab " * 80, "x" * 350]
    rows = []
    for i in range(80):
        text = words(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            a = rng.randrange(len(part) // 2)
            text += rng.choice(["", " ", "\n"]) + part[a:a + rng.randrange(90, 260)]
            text += words(rng.randrange(12))
        rows.append((1000 - i * 3, text))
    rows += [(5000, rows[3][1]), (5001, rows[3][1]), (2, None), (1, ""), (None, rows[4][1]),
             (None, None), rows[7], (6000, "y" * 99), (6001, "y" * 100), (6002, "y" * 101)]
    return rows


def test_stretches_cover_each_string_once():
    data = (corpus(1)[0][1] + "ab " * 100 + corpus(1)[5][1]).encode()
    first, count, _, _ = stretches(data)
    assert first[0] == 0 and (first[1:] == (first + count)[:-1]).all()
    assert (first + count)[-1] == len(data) - LENGTH + 1 and count.max() <= 51
    assert [len(x) for x in stretches(b"y" * 99)] == [0] * 4


def test_equal_to_comparing_all_strings(spark, tmp_path):
    for seed, batch in ((1, "7"), (2, "10000")):
        rows = corpus(seed)
        df = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                   "doc_id long, text string, whole string, place int")
        folder = f"{tmp_path}/{seed}"
        df.repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        got = sorted((r["doc_id"] or -1, r["n_bytes"], r["n_removed"], r["n_spans"],
                      r["kept_sha256"]) for r in repeat_removals(spark, folder).collect())
        assert got == brute(rows)
        kept = without_repeats(df)
        assert kept.columns == df.columns and kept.count() == len(rows)
        assert {r["whole"] for r in kept.collect()} == {"x"}
    assert without_repeats(df.limit(0)).count() == 0


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "".join(t or "" for _, t in corpus(3)).encode()
    whole = stretches(text)
    monkeypatch.setattr(repeats, "BYTES_AT_ONCE", 1000)
    parts = [(start, stretches(part)) for start, part in repeats.parts(text)]
    assert len(parts) > 5
    assert sum(int(p[1].sum()) for _, p in parts) == int(whole[1].sum())
    strings = {int(a) for _, p in parts for a in p[2]}
    assert {int(a) for a in whole[2]} <= strings


def test_common_passages_in_differing_surroundings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 3)
    monkeypatch.setattr(repeats, "SAMPLE", 2)
    rng = random.Random(5)

    def text(n, letters="abcdefgh "):
        return "".join(rng.choices(letters, k=n))

    lines = text(90), text(130)
    rows = [(i, text(rng.randrange(20, 40)) + rng.choice(lines) + text(rng.randrange(20, 40)))
            for i in range(300)] + [(None, text(30) + lines[1] + text(30)) for _ in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert repeats.common_anchors(repeats.keyed(docs)).count() > 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = repeat_removals(spark, str(tmp_path)).collect()
    assert sorted((-1 if r[0] is None else r[0] or -1, *r[1:]) for r in got) == brute(rows)
    kept = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert all(kept[i] == t for i, t in rows if i is not None and lines[0] in t)
