"""The manifest against trees built from sorted lists."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

from pursefit.llm.manifest import document_manifest, ranked


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of ``nodes`` and, for each of them, what lies left and right on every level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 16])))
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def brute(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, leaf(*r)), r) for r in rows if r[1] == source)
        trees.append((own, *tree([key[2] for key, _ in own])))
    root, tops = tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops, strict=True):
        for (key, row), path in zip(own, paths, strict=True):
            path = path + top
            text = row[4]
            if crc32(str(row[0]).encode()) % 5 == 0 and row[0] is not None and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = leaf(*row[:4], text)
            for left, right in path:
                folded = h(left, folded, right)
            out.append((row[0], key[2], subroot, root, h(*[a + b for a, b in path]), folded,
                        folded == root))
    return out


def same(rows, want):
    def order(r):
        return (r[0] is None, r[0] or 0, *r[1:])
    return sorted(map(tuple, rows), key=order) == sorted(want, key=order)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, position int"


def check(spark, folder, rows):
    spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(5).write.parquet(
        f"{folder}/documents.parquet")
    result = document_manifest(spark, str(folder))
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                              "verified"]
    assert same(result.collect(), brute(rows))


def test_equal_to_sorted_trees(spark, tmp_path):
    rng = random.Random(3)
    ids = rng.sample(range(-300, 90_000), 900)
    sizes = ["big"] * 560 + ["Él"] * 17 + ["e"] * 16 + ["one"] + [None] * 40 + [""] * 3
    rows = [(i, s if n < len(sizes) else f"s{n % 23}", rng.choice(["en", None]),
             rng.choice([None, 4]), rng.choice([None, "", "Ab É", "no capitals", "X" * 5000]))
            for n, (i, s) in enumerate(zip(ids, sizes + [""] * 900, strict=False))]
    check(spark, tmp_path / "all", rows)


def test_repeated_rows_and_null_ids(spark, tmp_path):
    rows = [(i, "a", "en", 1, f"Text {i}") for i in range(40)]
    rows += [rows[7]] * 30 + [(9, "a", "en", 1, f"other {i}") for i in range(5)]
    rows += [(None, "a", None, None, None)] * 3 + [(None, "b", None, None, "T")]
    rows += [(-(1 << 63), "a", "en", 1, "T"), ((1 << 63) - 1, "a", "en", 1, "T")]
    check(spark, tmp_path / "odd", rows)


def test_one_row_and_none(spark, tmp_path):
    check(spark, tmp_path / "one", [(5, None, "en", 1, "Alone")])
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_manifest(spark, f"{tmp_path}/none").count() == 0


def test_very_many_equal_rows_get_places_of_their_own(spark):
    rows = spark.range(10_000).selectExpr("0L as tree", "id div 9000 as k", "'x' as leaf")
    places = sorted((r["k"], r["position"]) for r in ranked(rows, "k", "leaf").collect())
    assert [p for _, p in places] == list(range(10_000))
