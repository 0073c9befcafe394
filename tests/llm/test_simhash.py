"""SimHash fingerprints and groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from pursefit.llm.components import connected_components
from pursefit.llm.simhash import BKTree, fingerprint, near_duplicates, spanning_links


def brute_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, bits):
    """The group number of each value, by repeated merging over all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("text", [
    None, "", " \t\n\v", "one", "One two", "one TWO three", "a b c d", "É é\xa0x y z \x1c q",
    "same same same same same", "x" * 5000 + " y z w"])
def test_fingerprint_by_definition(text):
    assert fingerprint(text) == brute_fingerprint(text)


def test_tree_finds_every_near_value():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
              for c in centres for _ in range(15)}
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in list(values)[:50]:
        assert sorted(tree.near(v, 2)) == sorted(o for o in values if (o ^ v).bit_count() <= 2)


def test_spanning_links_connect_what_all_pairs_connect():
    rng = random.Random(4)
    base = rng.getrandbits(64)
    values = list({base ^ (1 << rng.randrange(16)) ^ (1 << rng.randrange(16)) for _ in range(60)})
    links = spanning_links(values, 1)
    joined = brute_groups(values, 1)
    assert len(links) == len(values) - len(set(joined))
    assert all((a ^ b).bit_count() <= 1 for a, b in links)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, 1001 + i) for i in range(50)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), *chain[:5]], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{1001 + i: 1000 for i in range(50)}}
    assert connected_components(edges.limit(0)).count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.randrange(3)):
                changed[rng.randrange(400)] = rng.choice(vocabulary)
            rows.append(" ".join(changed))
    rows += [None, "", "  ", "solo", rows[0], rows[0].upper()]
    ids = [*range(100, 100 + len(rows) - 2), None, 100]     # a null id and a repeated one
    docs = spark.createDataFrame(
        [(i, t, "x", 1) for i, t in zip(ids, rows, strict=True)],
        "doc_id long, text string, root string, fingerprint int")
    prints = [brute_fingerprint(t) for t in rows]
    groups = brute_groups(prints, 2)
    least = {}
    for g, i in zip(groups, ids, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    want = sorted((i or 0, p, least[g]) for i, p, g in zip(ids, prints, groups, strict=True))
    got = sorted((r["doc_id"] or 0, r["fingerprint"] % (1 << 64), r["component_id"])
                 for r in near_duplicates(docs).collect())
    assert got == want
    assert len(set(groups)) < len(rows) - 6
    assert near_duplicates(docs.limit(0)).count() == 0
