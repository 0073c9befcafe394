"""Column helpers on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pursefit.functions.dates import calendar_dimension, local_date, resolve_bound
from pursefit.functions.text import normalized_name, snake_case, title_case
from pursefit.sources.wearables import metric_value

d = dt.date.fromisoformat


def test_resolve_bound(spark):
    rows = [("2022-11-01",), ("today",), ("12 weeks ago",), (" 3 Days Ago ",), ("1 week ago",),
            ("next tuesday",), ("2023-02-30",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    got = [r.v for r in df.select(resolve_bound(F.col("text"), F.lit(d("2023-07-05"))).alias("v"))
           .collect()]
    assert got == [d("2022-11-01"), d("2023-07-05"), d("2023-04-12"), d("2023-07-02"),
                   d("2023-06-28"), None, None, None]


def test_calendar_dimension(spark):
    ranges = spark.createDataFrame(
        [(1, d("2023-03-30"), d("2023-04-02")), (2, d("2023-05-01"), d("2023-04-30"))],
        "owner_id long, start date, end date")
    got = [(r.owner_id, str(r.date), str(r.week), str(r.month), str(r.quarter))
           for r in calendar_dimension(ranges).orderBy("owner_id", "date").collect()]
    assert got == [
        (1, "2023-03-30", "2023-03-27", "2023-03-01", "2023-01-01"),
        (1, "2023-03-31", "2023-03-27", "2023-03-01", "2023-01-01"),
        (1, "2023-04-01", "2023-03-27", "2023-04-01", "2023-04-01"),
        (1, "2023-04-02", "2023-03-27", "2023-04-01", "2023-04-01"),
    ]


def test_case_conversions(spark):
    rows = [("AlpineSki",), ("BackcountrySki",), ("WeightTraining",), ("HTTPServer",),
            ("E-Bike",), ("Run2Work",), ("resting_heart_rate",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r.s, r.title) for r in df.select(snake_case(F.col("t")).alias("s"),
                                             title_case(F.col("t")).alias("title")).collect()]
    assert [g[0] for g in got] == ["alpine_ski", "backcountry_ski", "weight_training",
                                   "http_server", "e_bike", "run2_work", "resting_heart_rate", None]
    assert got[6][1] == "Resting Heart Rate" and got[0][1] == "Alpine Ski"


def test_local_date_and_metric_text(spark):
    df = spark.createDataFrame(
        [("2023-05-15T23:30:00Z", "71.25"), ("2023-05-16T00:10:00+02:00", "NaN"),
         ("garbage", ""), (None, "0"), ("2023-02-30T10:00:00Z", "1e3")],
        "ts string, v string")
    got = [(r.day, r.value) for r in
           df.select(local_date("ts").alias("day"), metric_value(F.col("v")).alias("value")).collect()]
    assert got == [(d("2023-05-15"), 71.25), (d("2023-05-16"), None), (None, None),
                   (None, 0.0), (None, 1000.0)]


def test_normalized_name(spark):
    # Payee texts as a bank shows them; made up for the test.
    rows = [("Harbor Hotel #4652",), ("  HARBOR  hotel ",), ("PENDING Harbor Hotel",),
            ("Café Lumière",), ("Bazaar Tips*1A2",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    got = [r.k for r in df.select(normalized_name(F.col("n")).alias("k")).collect()]
    assert got == ["harbor hotel", "harbor hotel", "harbor hotel", "café lumière",
                   "bazaar tips 1a2", None]
