"""Declared schemas of landed payloads, stored tables and curated outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- payloads
BANK_TXN_ELEMENT = _struct(
    ("transaction_id", StringType()),
    ("name", StringType()),
    ("date", StringType()),
    ("merchant_name", StringType()),
    ("amount", MONEY),
    ("category", ArrayType(StringType())),
    ("personal_finance_category",
     _struct(("primary", StringType()), ("detailed", StringType()))),
)

BANK_PAGES = _struct(
    ("landed_seq", LongType()),
    ("owner_id", LongType()),
    ("account", StringType()),
    ("request_id", StringType()),
    ("page_offset", LongType()),
    ("total_transactions", LongType()),
    ("transactions", ArrayType(BANK_TXN_ELEMENT)),
)

EXPENSE_USER = _struct(
    ("id", LongType()),
    ("first_name", StringType()),
    ("net_balance", StringType()),
    ("paid_share", StringType()),
    ("owed_share", StringType()),
)

EXPENSE_PAYLOADS = _struct(
    ("landed_seq", LongType()),
    ("id", LongType()),
    ("date", StringType()),
    ("description", StringType()),
    ("payment", BooleanType()),
    ("cost", StringType()),
    ("deleted_at", StringType()),
    ("group_id", LongType()),
    ("category", _struct(("name", StringType()))),
    ("users", ArrayType(EXPENSE_USER)),
    ("owner_id", LongType()),
)

EXPENSE_GROUPS = _struct(
    ("landed_seq", LongType()),
    ("id", LongType()),
    ("name", StringType()),
    ("owner_id", LongType()),
)

ACTIVITY_PAYLOADS = _struct(
    ("landed_seq", LongType()),
    ("id", LongType()),
    ("start_date", StringType()),
    ("start_date_local", StringType()),
    ("name", StringType()),
    ("type", StringType()),
    ("distance", DoubleType()),
    ("moving_time", LongType()),
    ("elapsed_time", LongType()),
    ("total_elevation_gain", DoubleType()),
    ("elev_high", DoubleType()),
    ("elev_low", DoubleType()),
    ("average_speed", DoubleType()),
    ("max_speed", DoubleType()),
    ("owner_id", LongType()),
)

HEART_ZONE = _struct(("name", StringType()), ("minutes", DoubleType()))

HEART_PAYLOADS = _struct(
    ("landed_seq", LongType()),
    ("owner_id", LongType()),
    ("activities_heart", ArrayType(_struct(
        ("dateTime", StringType()),
        ("value", _struct(
            ("restingHeartRate", DoubleType()),
            ("heartRateZones", ArrayType(HEART_ZONE)),
        )),
    ))),
)

METRIC_PAYLOADS = _struct(
    ("landed_seq", LongType()),
    ("owner_id", LongType()),
    ("resource", StringType()),
    ("series", ArrayType(_struct(("dateTime", StringType()), ("value", StringType())))),
)

SLEEP_PAYLOADS = _struct(
    ("landed_seq", LongType()),
    ("owner_id", LongType()),
    ("sleep", ArrayType(_struct(
        ("dateOfSleep", StringType()),
        ("startTime", StringType()),
        ("endTime", StringType()),
        ("efficiency", DoubleType()),
        ("minutesAsleep", DoubleType()),
        ("awakeningsCount", DoubleType()),
    ))),
)

CATEGORY_RULES = _struct(
    ("category", StringType()),
    ("category_rank", IntegerType()),
    ("source", StringType()),
    ("field", StringType()),
    ("value", StringType()),
)

# ----------------------------------------------------------- stored tables
BANK_TXNS = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("date", DateType()),
    ("category", StringType()),
    ("merchant_name", StringType()),
    ("account", StringType()),
    ("amount", MONEY),
    ("owner_id", LongType()),
)

SHARED_EXPENSES = _struct(
    ("id", LongType()),
    ("date", DateType()),
    ("description", StringType()),
    ("is_payment", BooleanType()),
    ("cost", MONEY),
    ("category", StringType()),
    ("user_names", ArrayType(StringType())),
    ("net_balance", MONEY),
    ("paid_share", MONEY),
    ("owed_share", MONEY),
    ("group_id", LongType()),
    ("group_name", StringType()),
    ("owner_id", LongType()),
)

ACTIVITIES = _struct(
    ("id", LongType()),
    ("date", DateType()),
    ("start_date", TimestampType()),
    ("name", StringType()),
    ("type", StringType()),
    ("distance", DoubleType()),
    ("moving_time", LongType()),
    ("elapsed_time", LongType()),
    ("total_elevation_gain", DoubleType()),
    ("elev_high", DoubleType()),
    ("elev_low", DoubleType()),
    ("average_speed", DoubleType()),
    ("max_speed", DoubleType()),
    ("owner_id", LongType()),
)

# Column order of the rows the ingest jobs append (owner first).
BANK_COLUMNS = ["owner_id", "id", "name", "date", "category", "merchant_name",
                "account", "amount"]
SHARED_COLUMNS = ["owner_id", "id", "date", "description", "is_payment", "cost",
                  "category", "user_names", "net_balance", "paid_share",
                  "owed_share", "group_id", "group_name"]
ACTIVITY_COLUMNS = ["owner_id", "id", "date", "start_date", "name", "type",
                    "distance", "moving_time", "elapsed_time",
                    "total_elevation_gain", "elev_high", "elev_low",
                    "average_speed", "max_speed"]

HEARTS = _struct(
    ("owner_id", LongType()), ("id", LongType()), ("date", DateType()),
    ("fat_burn", DoubleType()), ("cardio", DoubleType()), ("peak", DoubleType()),
    ("resting_heart_rate", DoubleType()),
)
SLEEPS = _struct(
    ("owner_id", LongType()), ("id", LongType()), ("date", DateType()),
    ("start_time", TimestampNTZType()), ("end_time", TimestampNTZType()),
    ("efficiency", DoubleType()), ("minutes_asleep", DoubleType()),
    ("awakenings_count", DoubleType()),
)
BODY_METRICS = _struct(
    ("owner_id", LongType()), ("metric", StringType()), ("id", LongType()),
    ("date", DateType()), ("value", DoubleType()),
)

STORED = {
    "bank_txns": BANK_TXNS,
    "shared_expenses": SHARED_EXPENSES,
    "activities": ACTIVITIES,
}

LANDED = {
    "bank_pages": BANK_PAGES,
    "expense_payloads": EXPENSE_PAYLOADS,
    "expense_groups": EXPENSE_GROUPS,
    "activity_payloads": ACTIVITY_PAYLOADS,
    "heart_payloads": HEART_PAYLOADS,
    "metric_payloads": METRIC_PAYLOADS,
    "sleep_payloads": SLEEP_PAYLOADS,
    "category_rules": CATEGORY_RULES,
}

# Further landings with the layout of another table.
LATER = {"bank_backfill_pages": BANK_PAGES, "expense_updates": LANDED["expense_payloads"]}
ALL_TABLES = {**STORED, **LANDED, **LATER}
