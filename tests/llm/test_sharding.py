"""Placement by the hash tree: balance, confined movement, odd rows."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from pursefit.llm.sharding import Shard, layout, place, shard_documents


def placed(df, shards):
    return {r["id"]: r["s"] for r in place(df, "id", shards, "s").collect()}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(12_000)
    for count in (24, 25, 30):
        old, new = placed(ids, layout(count)), placed(ids, layout(count + 1))
        moved = {new[i] for i in old if old[i] != new[i]}
        assert moved == {count}
        share = sum(s == count for s in new.values()) / len(new)
        assert abs(share - 1 / (count + 1)) < 0.01


def test_movement_stays_in_subtrees_whose_weight_changes(spark):
    """A heavier shard in rack b of region r0 leaves the other region's rows among themselves."""
    tree = [Shard(r, k, n) for n, (r, k) in enumerate(
        (r, k) for r in ("r0", "r1") for k in ("a", "b") for _ in range(2))]
    heavier = [s._replace(weight=3.0) if s.number == 3 else s for s in tree]
    ids = spark.range(8000)
    old, new = placed(ids, tree), placed(ids, heavier)
    region = {s.number: s.region for s in tree}
    for i in old:
        if region[new[i]] == "r1":
            assert new[i] == old[i]
    share = sum(s == 3 for s in new.values()) / len(new)
    assert abs(share - 3 / 10) < 0.02
    assert 5 not in placed(ids, [s._replace(weight=0.0) if s.number == 5 else s
                                 for s in tree]).values()


def test_documents_get_gapless_slots(spark, tmp_path):
    rows = [(i, f"text é {i}") for i in range(700)] + [(3, "again"), (None, None), (None, "x"), (9, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = shard_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or -1 if i != 0 else -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()))
        for i, t in rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["law"] == "key" and r["grown_shard"] in (r["shard"], 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in got if r["doc_id"] is None}) == 1
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert shard_documents(spark, f"{tmp_path}/none").agg(F.count("*")).first()[0] == 0
