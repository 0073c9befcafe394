"""Operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursefit.config import RECONCILE
from pursefit.functions.ids import content_id_of
from pursefit.operators import matching
from pursefit.operators.band_join import Band, band_join
from pursefit.operators.matching import nearest_matching
from pursefit.operators.reconcile import drop_settlements, settle_one_to_one
from pursefit.plans import finance, learned
from pursefit.plans.ingest import SLEEP_CONTENT
from pursefit.sources.tables import read_table
from pursefit.sources.wearables import normalize_sleep
from tests.conftest import data_root

BASE_DAY = dt.date(2023, 6, 1)


def _sides(rng, n_left, n_right):
    left = []
    for i in range(n_left):
        owner = rng.choice([1, 2])
        day = BASE_DAY + dt.timedelta(days=rng.randint(-40, 40))
        amt = D(rng.randint(-3000, 3000)) / 100 if rng.random() > 0.1 else None
        left.append((i, owner, day if rng.random() > 0.05 else None, amt))
    right = []
    for j in range(n_right):
        owner = rng.choice([1, 2])
        day = BASE_DAY + dt.timedelta(days=rng.randint(-40, 40))
        amt = D(rng.randint(-3000, 3000)) / 100 if rng.random() > 0.1 else None
        right.append((j, owner, day, amt))
    return left, right


def test_band_join_equals_nested_loop(spark):
    rng = random.Random(7)
    lo_d, hi_d, tol = -3, 5, D("4.50")
    for trial in range(3):
        left, right = _sides(rng, 300, 200)
        ldf = spark.createDataFrame(left, "lid long, lowner long, ldate date, lamt decimal(18,2)")
        rdf = spark.createDataFrame(right, "rid long, rowner long, rdate date, ramt decimal(18,2)")
        for how in ("inner", "left"):
            got = band_join(ldf, rdf, [("lowner", "rowner")],
                            [Band("ldate", "rdate", lo_d, hi_d, "date"),
                             Band("lamt", "ramt", -tol, tol, "money")], how=how)
            got_pairs = sorted((r.lid, r.rid) for r in got.collect())
            want = []
            for lid, lo, ld, la in left:
                hits = [rid for rid, ro, rd, ra in right
                        if lo == ro and ld is not None and la is not None and ra is not None
                        and lo_d <= (ld - rd).days <= hi_d and abs(la - ra) <= tol]
                want += [(lid, rid) for rid in hits]
                if how == "left" and not hits:
                    want.append((lid, None))
            assert got_pairs == sorted(want, key=lambda p: (p[0], -1 if p[1] is None else p[1]))


def _sequential_greedy(edges):
    taken_l, taken_r, out = set(), set(), []
    for e in sorted(edges, key=lambda e: (e[3], e[4], e[2], e[1])):
        owner, left, right = e[0], e[1], e[2]
        if (owner, left) in taken_l or (owner, right) in taken_r:
            continue
        taken_l.add((owner, left))
        taken_r.add((owner, right))
        out.append(e)
    return sorted(out)


def _pairs_within(left, right, days, tolerance):
    """Every (owner, left id, right id, gap, days) that may be matched."""
    return {(owner, lid, rid, abs(lv - rv), (ld - rd).days)
            for owner, lid, ld, lv in left for other, rid, rd, rv in right
            if owner == other and None not in (lid, ld, lv, rid, rd, rv)
            and abs(lv - rv) <= tolerance and days[0] <= (ld - rd).days <= days[1]}


@pytest.mark.parametrize(("seed", "days", "values"), [(11, (0, 20), 12), (12, (-2, 3), 40),
                                                       (13, (0, 4), 3)])
def test_nearest_matching_equals_sequential(spark, seed, days, values):
    """With ties, copies, ids of several contents, repeated rows and nulls."""
    rng = random.Random(seed)

    def drawn(ids):
        rows = [(rng.choice([1, 1, 2]), rng.choice(ids),
                 dt.date(2023, 5, 1) + dt.timedelta(rng.randint(0, 12)),
                 D(rng.randint(-values, 0))) for _ in range(70)]
        copies = [(1, i, dt.date(2023, 5, 5), D(-2)) for i in ids[-9:-1]]
        return [*rows, *rows[:5], *copies, (1, ids[0], None, D(-1)),
                (1, ids[1], dt.date(2023, 5, 2), None), (2, None, dt.date(2023, 5, 2), D(-1))]

    left, right = drawn([f"b{i:03}" for i in range(90)]), drawn(list(range(90)))
    schema = "owner_id long, id {}, date date, value decimal(18,2)"
    got = nearest_matching(spark.createDataFrame(left, schema.format("string")),
                           spark.createDataFrame(right, schema.format("long")), days, D(5))
    want = _sequential_greedy(_pairs_within(left, right, days, D(5)))
    assert want and sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize(("seed", "size"), [(21, 30), (22, 8)])
def test_ranges_of_a_large_owner_match_as_a_whole(spark, monkeypatch, seed, size):
    monkeypatch.setattr(matching, "RANGE_ROWS", size)
    rng = random.Random(seed)

    def drawn(ids):
        return [(rng.choice([1, 1, 1, 2]), rng.choice(ids),
                 dt.date(2023, 5, 1) + dt.timedelta(rng.randint(0, 12)),
                 D(rng.randint(-9000, 0)) / 100) for _ in range(150)]

    left, right = drawn([f"b{i:03}" for i in range(400)]), drawn(list(range(400)))
    schema = "owner_id long, id {}, date date, value decimal(18,2)"
    got = nearest_matching(spark.createDataFrame(left, schema.format("string")),
                           spark.createDataFrame(right, schema.format("long")), (0, 6), D(5))
    want = _sequential_greedy(_pairs_within(left, right, (0, 6), D(5)))
    assert want and sorted(map(tuple, got.collect())) == want


def test_a_long_chain_of_competing_rows_takes_few_jobs(spark, monkeypatch):
    """Every row is nearest to the next one, which is nearer to the one after it."""
    day, value, rows = dt.date(2023, 5, 2), 0, ([], [])
    for i in range(80):
        rows[i % 2].append((1, i, day, D(value) / 100))
        value += 200 - i
    left, right = (spark.createDataFrame(r, "owner_id long, id long, date date, value decimal(18,2)")
                   for r in rows)
    cuts, frame = [], type(left)
    cut = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: cuts.append(1) or cut(df, *a))
    got = nearest_matching(left, right, (0, 3), D(5)).collect()
    assert sorted(map(tuple, got)) == _sequential_greedy(_pairs_within(*rows, (0, 3), D(5)))
    assert len(cuts) <= 8


def test_nearest_matching_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, 1, dt.date(2023, 5, 2), D(-1))],
                                 "owner_id long, id long, date date, value decimal(18,2)")
    assert nearest_matching(rows, rows.limit(0), (0, 3), D(5)).isEmpty()
    assert nearest_matching(rows.limit(0), rows, (0, 3), D(5)).isEmpty()


def test_tied_copies_are_settled_in_few_rounds(spark, monkeypatch):
    """Sixty equal inflows, and as many equal repayments, of one owner."""
    day = dt.date(2023, 5, 2)
    bank = spark.createDataFrame(
        [(1, f"b{i:03}", RECONCILE.peer_name, day, RECONCILE.wallet_account, D("-20.00"))
         for i in range(60)] +
        [(1, "x", RECONCILE.peer_name, day, RECONCILE.wallet_account, D("-25.00"))],
        "owner_id long, id string, name string, date date, account string, amount decimal(18,2)")
    shared = spark.createDataFrame(
        [(1, i, day, True, D("-20.00"), "") for i in range(60)],
        "owner_id long, id long, date date, is_payment boolean, net_balance decimal(18,2), "
        "description string")
    rounds = []
    empty = DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda df: rounds.append(1) or empty(df))
    got = settle_one_to_one(bank, shared).collect()
    assert sorted((r.bank_id, r.shared_id) for r in got) == [(f"b{i:03}", i) for i in range(60)]
    assert len(rounds) <= 4


def _py_text(v):
    if v is None:
        return "\\N"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def test_content_id_matches_python_md5(spark):
    base = os.path.join(data_root(), "odd")
    rows = normalize_sleep(read_table(spark, base, "sleep_payloads"))
    got = rows.select(*SLEEP_CONTENT, content_id_of(rows, SLEEP_CONTENT).alias("id")).collect()
    assert got
    for r in got:
        text = "_".join(_py_text(r[c]) for c in SLEEP_CONTENT)
        want = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)
        assert r.id == want, text


def test_content_id_edge_doubles(spark):
    values = [81.0, 1e7, 1.5e-5, 0.1 + 0.2, -0.0, 123456789012.5, None]
    df = spark.createDataFrame([(1, v) for v in values], "owner_id long, value double")
    got = df.select("value", content_id_of(df, ["owner_id", "value"]).alias("id")).collect()
    for r in got:
        text = "_".join(["1", _py_text(r.value)])
        assert r.id == int(hashlib.md5(text.encode()).hexdigest()[:15], 16), text


def test_spend_quantiles_within_rank_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = {(r.owner_id, r.category): r for r in finance.spend_quantiles_approx(spark, base).collect()}
    bank = read_table(spark, base, "bank_txns").where(
        (F.col("amount") > 0) & F.col("category").isNotNull())
    groups = {}
    for r in bank.select("owner_id", "category", "amount").collect():
        groups.setdefault((r.owner_id, r.category), []).append(r.amount)
    assert set(groups) == set(got)
    for key, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[key].rows == n
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert positions, (key, value)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (key, q, value)


def test_learned_fill_held_out_accuracy(spark):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root(), folder)
        out = learned.learned_category_fill(spark, base)
        bank = read_table(spark, base, "bank_txns")
        expected = bank.where(F.col("id").rlike(r"\d$") | F.col("category").isNull()).count()
        assert out.count() == expected
        assert out.where(F.col("predicted").isNull()).count() == 0
        assert out.where(~F.col("predicted").isin(*learned.CATEGORIES)).count() == 0
        scored = out.where(F.col("held_out") & F.col("category").isNotNull())
        accuracy = scored.where(F.col("predicted") == F.col("category")).count() / scored.count()
        assert accuracy >= 0.85, (folder, accuracy)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_settle_one_to_one_equals_sequential_on_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    bank, shared = read_table(spark, base, "bank_txns"), read_table(spark, base, "shared_expenses")
    p = RECONCILE
    inflows = drop_settlements(bank, shared, p).where(
        (F.col("account") == p.wallet_account) & (F.col("name") == p.peer_name)
        & (F.col("amount") < 0)).select("owner_id", "id", "date", "amount")
    repaid = shared.where("is_payment and net_balance < 0").select(
        "owner_id", "id", "date", "net_balance")
    edges = _pairs_within(*(set(map(tuple, t.collect())) for t in (inflows, repaid)),
                          p.inflow_lag, p.inflow_tolerance)
    got = settle_one_to_one(bank, shared)
    assert sorted(map(tuple, got.collect())) == _sequential_greedy(edges)
