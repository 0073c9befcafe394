"""Plain SQL statements of the ingest jobs, for checking them (DuckDB)."""

from pursefit.sources.payloads_sql import (
    BANK_ELEMENTS, BANK_RULES, HEART_ELEMENTS, METRIC_ELEMENTS, NORMALIZED_SHARED,
    SLEEP_ELEMENTS,
)


def _text(*fields: str) -> str:
    return "concat_ws('_', " + ", ".join(f"coalesce({f}, '\\N')" for f in fields) + ")"


def _id(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)"


def _v(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _d(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d')"


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"


HEART_ID = _id(_text(_v("owner_id"), _d("date"), _v("fat_burn"), _v("cardio"), _v("peak"),
                     _v("resting_heart_rate")))
SLEEP_ID = _id(_text(_v("owner_id"), _d("date"), _ts("start_time"), _ts("end_time"),
                     _v("efficiency"), _v("minutes_asleep"), _v("awakenings_count")))
METRIC_ID = _id(_text(_v("owner_id"), _d("date"), _v("value")))

CONTENT_ID_SQL = "WITH " + SLEEP_ELEMENTS + f"""
SELECT landed_seq, position, owner_id, {SLEEP_ID} AS id FROM sl"""

INGEST_HEART_RATES_SQL = "WITH " + HEART_ELEMENTS + f"""
SELECT DISTINCT owner_id, {HEART_ID} AS id, date, fat_burn, cardio, peak, resting_heart_rate
FROM hz"""

INGEST_SLEEPS_SQL = "WITH " + SLEEP_ELEMENTS + f"""
SELECT DISTINCT owner_id, {SLEEP_ID} AS id, date, start_time, end_time, efficiency,
       minutes_asleep, awakenings_count
FROM sl"""

INGEST_BODY_METRICS_SQL = "WITH " + METRIC_ELEMENTS + f"""
SELECT DISTINCT owner_id, metric, {METRIC_ID} AS id, date, value
FROM ms WHERE metric IS NOT NULL"""

_BANK_NEW = "WITH " + BANK_ELEMENTS + "," + BANK_RULES + """,
landed AS (
  SELECT owner_id, t.transaction_id AS id, t.name AS name,
         CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) AS date, category,
         t.merchant_name AS merchant_name, account, t.amount AS amount, landed_seq, position
  FROM cat
),
firsts AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY landed_seq, position) = 1
),
new_rows AS (
  SELECT owner_id, id, name, date, category, merchant_name, account, amount FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM bank_txns b WHERE b.owner_id = f.owner_id AND b.id = f.id)
)"""

INGEST_BANK_PAGES_SQL = _BANK_NEW + "\nSELECT * FROM new_rows"

LATE_BANK_ROWS_SQL = _BANK_NEW + """,
marks AS (SELECT owner_id, account, max(date) AS watermark FROM bank_txns GROUP BY ALL)
SELECT n.owner_id, n.id, n.account, n.date, m.watermark,
       CAST(datediff('day', n.date, m.watermark) AS INTEGER) AS days_late
FROM new_rows n JOIN marks m ON n.owner_id = m.owner_id AND n.account = m.account
WHERE n.date < m.watermark"""

INGEST_SHARED_EXPENSES_SQL = NORMALIZED_SHARED + """,
firsts AS (
  SELECT * FROM norm QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY landed_seq) = 1
)
SELECT owner_id, id, date, description, is_payment, cost, category, user_names, net_balance,
       paid_share, owed_share, group_id, group_name
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM shared_expenses s WHERE s.owner_id = f.owner_id AND s.id = f.id)"""

INGEST_ACTIVITIES_SQL = """
WITH firsts AS (
  SELECT * FROM activity_payloads
  QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY landed_seq) = 1
)
SELECT owner_id, id, TRY_CAST(substr(start_date_local, 1, 10) AS DATE) AS date,
       CAST(TRY_CAST(start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_date,
       name, type, distance, moving_time, elapsed_time, total_elevation_gain, elev_high,
       elev_low, average_speed, max_speed
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.owner_id = f.owner_id AND a.id = f.id)"""

MERGE_STATS_SQL = """
WITH both_sides AS (
  SELECT owner_id, unnest(transactions).transaction_id AS id, true AS new FROM bank_pages
  UNION ALL SELECT owner_id, id, false FROM bank_txns
)
SELECT owner_id, count(*) FILTER (WHERE new) AS fetched, count(*) FILTER (WHERE NOT new) AS stored,
       count(DISTINCT id) AS total,
       count(*) FILTER (WHERE NOT new) + count(*) FILTER (WHERE new) - count(DISTINCT id) AS dropped
FROM both_sides GROUP BY owner_id"""

CONFLICTING_BANK_IDS_SQL = """
WITH v AS (
  SELECT owner_id, id, name, date, category, merchant_name, account, amount, count(*) AS n
  FROM bank_txns GROUP BY ALL
)
SELECT owner_id, id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS copies,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM v GROUP BY ALL HAVING count(*) >= 2"""

HIGH_WATERMARK_SQL = """
SELECT owner_id, 'bank_txns' AS source_table, account, max(date) AS latest_date,
       greatest(max(date), DATE '2022-03-16') AS resume_from
FROM bank_txns GROUP BY owner_id, account
UNION ALL
SELECT owner_id, 'shared_expenses', NULL, max(date), greatest(max(date), DATE '2022-11-01')
FROM shared_expenses GROUP BY owner_id
UNION ALL
SELECT owner_id, 'activities', NULL, max(date), greatest(max(date), DATE '2021-10-01')
FROM activities GROUP BY owner_id"""

BACKFILL_WINDOWS_SQL = """
WITH entries AS (
  SELECT owner_id, 'heart' AS resource, unnest(activities_heart).dateTime AS d FROM heart_payloads
  UNION ALL SELECT owner_id, 'sleep', unnest(sleep).dateOfSleep FROM sleep_payloads
  UNION ALL SELECT owner_id, resource, unnest(series).dateTime FROM metric_payloads
),
last AS (
  SELECT owner_id, resource,
         greatest(max(CAST(try_strptime(d, '%Y-%m-%d') AS DATE)), DATE '2021-10-01') AS b
  FROM entries GROUP BY ALL
  HAVING max(CAST(try_strptime(d, '%Y-%m-%d') AS DATE)) IS NOT NULL
),
w AS (
  SELECT owner_id, resource, b + CAST(101 * k AS INTEGER) AS window_start
  FROM last, range(0, 100000) r(k)
  WHERE b <= DATE '2024-01-31' AND b + CAST(101 * k AS INTEGER) <= DATE '2024-01-31'
)
SELECT owner_id, resource, window_start,
       least(window_start + 100, DATE '2024-01-31') AS window_end
FROM w"""

BANK_RESUME_DATES_SQL = f"""
WITH lags AS (
  SELECT account, quantile_disc(days_late, 0.95) AS lag FROM ({LATE_BANK_ROWS_SQL}) GROUP BY account
),
latest AS (SELECT owner_id, account, max(date) AS latest_date FROM bank_txns GROUP BY ALL)
SELECT owner_id, account, latest_date, coalesce(lag, 0) AS lag_days,
       greatest(latest_date - CAST(coalesce(lag, 0) AS INTEGER), DATE '2022-03-16') AS resume_from
FROM latest LEFT JOIN lags USING (account)"""
