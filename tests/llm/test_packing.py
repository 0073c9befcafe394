"""Packing plans and packed documents: nothing lost, nothing overlaps, few gaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from pursefit.llm.packing import exact_fill, packed_documents, packing_plan
from pursefit.llm.words import vocabulary_path


def test_exact_fills():
    left = np.zeros(101, np.int64)
    left[[50, 30, 20, 7, 3]] = 1
    assert exact_fill(left, 50) == (50,)
    assert exact_fill(left, 80) == (50, 30)
    assert exact_fill(left, 57) == (50, 7)
    assert exact_fill(left, 60) == (50, 7, 3)
    assert exact_fill(left, 40) == (30, 7, 3) and exact_fill(left, 45) == ()
    assert exact_fill(left, 14) == ()    # 7 is there once
    left[20] = 2
    assert exact_fill(left, 40) == (20, 20)
    assert left.sum() == 6


def test_plans_use_every_piece_once():
    rng = random.Random(1)
    for size in (0, 1, 50, 3000):
        lengths = Counter(rng.randint(1, 200) for _ in range(size))
        plan = packing_plan(lengths, 200)
        used = Counter()
        for pattern, times in plan:
            assert sum(pattern) <= 200 and times > 0
            for n in pattern:
                used[n] += times
        assert used == lengths
        sequences = sum(times for _, times in plan)
        least = -(-sum(n * k for n, k in lengths.items()) // 200)
        assert least <= sequences <= 1.02 * least + 8
    assert packing_plan({200: 10 ** 9, 100: 10 ** 9}, 200) == [
        ((200,), 10 ** 9), ((100, 100), 10 ** 9 // 2)]


def test_documents_are_packed_whole(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["Über", "the", "x9!", "don't", "中文"], k=rng.randint(0, 900))))
            for i in range(120)]
    rows += [(500, "word " * 5000), (501, None), (None, "a"), (3, "again"), rows[5]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, piece string, length int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = packed_documents(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(vocabulary_path())
    want = []
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            want.append((-1 if i is None else i, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["piece"], r["start"], r["length"],
                   r["ids_crc32"]) for r in got) == sorted(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert packed_documents(spark, f"{tmp_path}/none").count() == 0
