"""Hand-derived cases: small invented tables with known answers."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

from pyspark.sql import functions as F

from pursefit import schemas
from pursefit.config import ReconcileParams
from pursefit.operators.merge import first_per_key, new_keys_only
from pursefit.plans import fitness, ledger
from pursefit.plans.ingest import backfill_windows

d = dt.date.fromisoformat

# Payee and account names of this invented household.
PARAMS = ReconcileParams(
    wallet_account="wallet", peer_name="FriendPay", marketplace_prefix="market",
    rent_name="Rent Check Adjustment", excluded_names=("INSURECO",),
    excluded_prefix="Market Tips")
START, END = d("2023-04-07"), d("2023-06-30")

BANK = [
    ("b1", "FriendPay", "2023-06-06", "transfer", "wallet", "40.00"),
    ("b2", "FriendPay", "2023-06-20", "transfer", "wallet", "-100.00"),
    ("b3", "Market Fresh", "2023-06-12", "general", "card", "90.00"),
    ("b4", "Rent Check Adjustment", "2023-06-14", "housing", "wallet", "3000.00"),
    ("b5", "Corner Cafe", "2023-06-24", "restaurants", "card", "30.00"),
    ("b6", "INSURECO", "2023-06-02", "transportation", "card", "120.00"),
    ("b7", "Market Tips*1", "2023-06-12", "general", "card", "10.00"),
    ("b8", "Unknown Shop", "2023-06-25", None, "card", "12.75"),
    ("b9", "Corner Cafe", "2023-04-06", "restaurants", "card", "20.00"),
]
SHARED = [
    (1, "2023-06-05", "Payment", True, "general", "40.50", "0.00", "40.50"),
    (2, "2023-06-10", "Payment", True, "general", "0.00", "60.00", "-60.00"),
    (3, "2023-06-13", "Groceries", False, "grocery", "100.00", "50.00", "50.00"),
    (4, "2023-06-01", "Rent", False, "housing", "3000.00", "1000.00", "2000.00"),
    (5, "2023-06-24", "Lunch", False, "restaurants", "30.00", "15.00", "15.00"),
    (6, "2023-06-25", "Brunch", False, "restaurants", "34.00", "17.00", "17.00"),
    (7, "2023-06-23", "Pizza night", False, "restaurants", "0.00", "24.00", "-24.00"),
    (8, "2023-06-22", "Not mine", False, "general", None, None, None),
]


def money(v):
    return None if v is None else D(v)


def bank_df(spark, rows=BANK):
    data = [(i, n, d(dd), c, None, a, money(m), 1) for i, n, dd, c, a, m in rows]
    return spark.createDataFrame(data, schemas.BANK_TXNS)


def shared_df(spark, rows=SHARED):
    data = [(i, d(dd), desc, pay, money(p), cat, [], money(net), money(p), money(o), None, None, 1)
            for i, dd, desc, pay, cat, p, o, net in rows]
    return spark.createDataFrame(data, schemas.SHARED_EXPENSES)


def ledger_rows(df):
    return sorted((r.id, str(r.date), r.category, r.account, str(r.amount), r.is_variable,
                   str(r.week), str(r.month)) for r in df.collect())


EXPECTED_LEDGER = sorted([
    ("b3", "2023-06-12", "grocery", "card", "50.00", True, "2023-06-12", "2023-06-01"),
    ("b4", "2023-06-14", "housing", "wallet", "2000.00", False, "2023-06-12", "2023-06-01"),
    ("b2", "2023-06-20", "transfer", "wallet", "-40.00", False, "2023-06-19", "2023-06-01"),
    ("7", "2023-06-23", "restaurants", "splitwise", "24.00", True, "2023-06-19", "2023-06-01"),
    ("b5", "2023-06-24", "restaurants", "card", "15.00", True, "2023-06-19", "2023-06-01"),
    ("b5", "2023-06-24", "restaurants", "card", "17.00", True, "2023-06-19", "2023-06-01"),
    ("b8", "2023-06-25", None, "card", "12.75", True, "2023-06-19", "2023-06-01"),
], key=str)


def test_ledger_golden(spark):
    got = ledger.build_ledger(bank_df(spark), shared_df(spark), START, END, PARAMS)
    assert sorted(ledger_rows(got), key=str) == EXPECTED_LEDGER


def test_ledger_stage_totals(spark):
    stages = ledger.ledger_stages(bank_df(spark), shared_df(spark), START, END, PARAMS,
                                  trim=False)
    rows, totals = [], []
    for name in ledger.STAGES:
        agg = stages[name].agg(F.count(F.lit(1)), F.sum("amount")).first()
        rows.append(agg[0])
        totals.append(str(agg[1]))
    assert rows == [9, 8, 8, 9, 10, 8, 7]
    assert totals == ["3222.75", "3182.75", "3242.75", "2204.75", "2228.75", "2098.75",
                      "2078.75"]


def test_trailing_spend_golden(spark):
    led = ledger.build_ledger(bank_df(spark), shared_df(spark), START, END, PARAMS)
    sums = led.agg(*ledger.trailing_sums(led, END, F.col("category") == "restaurants", "r"),
                   *ledger.trailing_sums(led, END, F.col("is_variable"), "v")).first()
    assert (str(sums.week_r), str(sums.quarter_r)) == ("56.00", "56.00")
    assert (str(sums.week_v), str(sums.quarter_v)) == ("68.75", "118.75")
    assert round(float(sums.week_r) - float(sums.quarter_r) / 12, 2) == 51.33
    assert round(float(sums.week_v) - float(sums.quarter_v) / 12, 2) == 58.85


def test_ledger_best_match_and_share_column(spark):
    best = ledger.build_ledger(bank_df(spark), shared_df(spark), START, END,
                               replace(PARAMS, group_matches="best"))
    b5 = [r.amount for r in best.where("id = 'b5'").collect()]
    assert b5 == [D("15.00")]
    owed = ledger.build_ledger(bank_df(spark), shared_df(spark), START, END,
                               replace(PARAMS, share_column="owed_share"))
    assert [r.amount for r in owed.where("id = 'b4'").collect()] == [D("1000.00")]


def test_inflow_takes_closest_repayment(spark):
    extra = SHARED + [(9, "2023-06-15", "Payment", True, "general", "0.00", "90.00", "-90.00")]
    base = ledger_rows(ledger.build_ledger(bank_df(spark), shared_df(spark), START, END, PARAMS))
    got = ledger_rows(ledger.build_ledger(bank_df(spark), shared_df(spark, extra), START, END,
                                          PARAMS))
    changed = [r for r in got if r not in base]
    assert [(r[0], r[4]) for r in changed] == [("b2", "-10.00")]
    assert len(got) == len(base)


def test_repeated_bank_rows_repeat(spark):
    rows = BANK + [BANK[4], BANK[1]]
    got = ledger.build_ledger(bank_df(spark, rows), shared_df(spark), START, END, PARAMS)
    ids = sorted(r.id for r in got.collect())
    assert ids.count("b5") == 4 and ids.count("b2") == 2


def test_ski_golden(spark):
    acts = [(1, "2023-01-07", "AlpineSki", 1000.0, 20.0), (2, "2023-01-07", "AlpineSki", 500.0, 25.0),
            (3, "2023-01-08", "BackcountrySki", 800.0, 10.0), (4, "2023-07-05", "Snowboard", 100.0, 5.0),
            (5, "2023-01-09", "NordicSki", 50.0, 4.0), (6, "2022-10-31", "AlpineSki", 900.0, 30.0)]
    data = [(i, d(dd), None, "x", t, 1.0, 1, 1, g, None, None, 1.0, s, 1) for i, dd, t, g, s in acts]
    df = spark.createDataFrame(data, schemas.ACTIVITIES)
    log = fitness.build_ski_log(df)
    assert sorted(r.id for r in log.collect()) == [1, 2, 3, 4]
    from pursefit.plans.review import summarize
    empty_led = spark.createDataFrame([], "owner_id long, date date, category string, "
                                          "amount decimal(18,2), is_variable boolean")
    empty_vit = spark.createDataFrame([], "owner_id long, date date, type string, value double")
    s = summarize(log, empty_led, empty_vit, END).first()
    assert (s.ski_days, s.tour_days) == (3, 1)
    assert round(s.max_speed, 2) == 55.92
    assert round(s.elevation, 2) == 7874.02
    assert round(s.elevation_per_alpine, 2) == 2460.63
    assert s.latest_weight is None and s.week_restaurants == D("0.00")
    daily = fitness.build_ski_season_daily(log).orderBy("date").collect()
    assert [r.season_elevation for r in daily] == [4921, 7545, 7874]


def test_vitals_golden(spark):
    heart = spark.createDataFrame(
        [(1, 1, d("2023-06-28"), None, None, None, 55.0), (1, 2, d("2023-06-29"), None, None, None, None)],
        schemas.HEARTS)
    sleep = spark.createDataFrame(
        [(1, 3, d("2023-06-29"), None, None, None, 420.0, None),
         (1, 4, d("2023-06-29"), None, None, None, 60.0, None)], schemas.SLEEPS)
    metrics = spark.createDataFrame(
        [(1, "weight", 5, d("2023-06-28"), 170.0), (1, "bmi", 6, d("2023-06-28"), 22.5)],
        schemas.BODY_METRICS)
    long = fitness.all_vitals(heart, sleep, metrics)
    assert long.count() == 6
    latest = {r.type: r.value for r in fitness.latest_readings(long).collect()}
    assert latest == {"resting_heart_rate": 55.0, "sleep_hours": 7.0, "weight": 170.0, "bmi": 22.5}
    wide = {str(r.date): r for r in fitness.pivot_vitals(long).collect()}
    assert wide["2023-06-29"].sleep_hours == 4.0 and wide["2023-06-29"].weight is None


def test_merge_stored_wins_and_replay(spark):
    stored = spark.createDataFrame([(1, "1", "old"), (1, "2", "old")], "owner_id long, id string, v string")
    batch = spark.createDataFrame([(1, "2", "new", 1), (1, "3", "first", 2), (1, "3", "second", 3)],
                                  "owner_id long, id string, v string, seq long")
    first = first_per_key(batch, ["owner_id", "id"], ["seq"]).drop("seq")
    new = new_keys_only(first, stored, ["owner_id", "id"])
    assert [(r.id, r.v) for r in new.collect()] == [("3", "first")]
    merged = stored.unionByName(new)
    assert sorted((r.id, r.v) for r in merged.collect()) == [("1", "old"), ("2", "old"), ("3", "first")]
    assert new_keys_only(first, merged, ["owner_id", "id"]).count() == 0


def test_backfill_windows_split(spark):
    heart = spark.createDataFrame(
        [(1, 1, [("2023-01-01", (None, []))])], schemas.HEART_PAYLOADS)
    sleep = spark.createDataFrame([], schemas.SLEEP_PAYLOADS)
    metrics = spark.createDataFrame([], schemas.METRIC_PAYLOADS)
    got = backfill_windows(heart, sleep, metrics, d("2023-07-22")).orderBy("window_start").collect()
    assert [(str(r.window_start), str(r.window_end)) for r in got] == [
        ("2023-01-01", "2023-04-11"), ("2023-04-12", "2023-07-21"), ("2023-07-22", "2023-07-22")]
    assert backfill_windows(heart, sleep, metrics, d("2022-12-31")).count() == 0


def test_tiles_format_like_python(spark):
    from pursefit.plans.review import tiles
    summary = spark.createDataFrame(
        [(1, 3, 1, 55.9237, 7874.0157, None, D("1234.50"), D("600.00"), -1234.5, D("-12.00"),
          D("0.00"), 2.5, 55.0, 7.25, 170.05, None)],
        "owner_id long, ski_days long, tour_days long, max_speed double, elevation double, "
        "elevation_per_alpine double, week_restaurants decimal(18,2), "
        "quarter_restaurants decimal(18,2), restaurant_delta double, week_variable decimal(18,2), "
        "quarter_variable decimal(18,2), variable_delta double, latest_resting_heart_rate double, "
        "latest_sleep_hours double, latest_weight double, latest_bmi double")
    got = {r.label: (r.value, r.delta) for r in tiles(summary).collect()}
    assert len(got) == 11
    assert got["Max Speed"] == (f"{55.9237:,.0f}", None)
    assert got["Elevation"] == (f"{7874.0157:,.0f}", None)
    assert got["Elevation / Alpine"] == (None, None)
    assert got["Weekly Restaurant Spend"] == ("$" + f"{1234.50:,.0f}", f"{-1234.5:,.0f}")
    assert got["Weekly Variable Spend"] == ("$" + f"{-12.0:,.0f}", f"{2.5:,.0f}")
    assert got["Sleep Hours"] == (f"{7.25:.1f}", None)
    assert got["Weight"] == (f"{170.05:.1f}", None)
    assert got["Bmi"] == (None, None)


def test_audit_parts_golden(spark):
    parts = ledger.audit_parts(bank_df(spark), shared_df(spark), START, END, PARAMS).collect()
    by_stage = {r.stage: (r.rows, str(r.total)) for r in parts}
    assert [by_stage[s][0] for s in ledger.STAGES] == [9, 8, 8, 9, 10, 8, 7]
    assert [by_stage[s][1] for s in ledger.STAGES] == [
        "3222.75", "3182.75", "3242.75", "2204.75", "2228.75", "2098.75", "2078.75"]
