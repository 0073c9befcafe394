"""Plain SQL statements of the daily log and its correlations, for checking (DuckDB)."""

from pursefit.plans.fitness_sql import (
    BODY_METRICS_DAILY_SQL, SKI_SEASON_DAILY_SQL, SLEEP_NIGHTLY_SQL,
)
from pursefit.plans.ledger_sql import with_ledger
from pursefit.sources.payloads_sql import HEART_ELEMENTS

DAILY_LIFE_LOG_SQL = f"""
WITH l AS (
  SELECT owner_id, date, sum(amount) AS spend,
         sum(amount) FILTER (WHERE is_variable) AS variable_spend
  FROM ({with_ledger(start="2022-03-16")} SELECT * FROM led) GROUP BY ALL
),
a AS (
  SELECT owner_id, date, count(*) AS activities, sum(moving_time / 60) AS moving_minutes,
         sum(total_elevation_gain) AS elevation_m
  FROM (SELECT DISTINCT * FROM activities) GROUP BY ALL
),
s AS ({SLEEP_NIGHTLY_SQL}),
h AS (
  WITH {HEART_ELEMENTS}
  SELECT owner_id, date, resting_heart_rate FROM hz
  QUALIFY row_number() OVER (PARTITION BY owner_id, date
                             ORDER BY landed_seq DESC, position DESC) = 1
),
b AS ({BODY_METRICS_DAILY_SQL}),
d AS (
  SELECT owner_id, date FROM l UNION SELECT owner_id, date FROM a
  UNION SELECT owner_id, date FROM s UNION SELECT owner_id, date FROM h
  UNION SELECT owner_id, date FROM b
)
SELECT owner_id, date, CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend,
       CAST(coalesce(variable_spend, 0) AS DECIMAL(18,2)) AS variable_spend,
       coalesce(activities, 0) AS activities, coalesce(moving_minutes, 0) AS moving_minutes,
       coalesce(elevation_m, 0) AS elevation_m, hours_asleep AS sleep_hours,
       resting_heart_rate, distance, weight, fat, bmi
FROM d LEFT JOIN l USING (owner_id, date) LEFT JOIN a USING (owner_id, date)
LEFT JOIN s USING (owner_id, date) LEFT JOIN h USING (owner_id, date)
LEFT JOIN b USING (owner_id, date)
WHERE date IS NOT NULL"""

HABIT_CORRELATIONS_SQL = f"""
WITH days AS (
  SELECT * FROM ({DAILY_LIFE_LOG_SQL}) WHERE date BETWEEN DATE '2022-03-16' AND DATE '2023-07-05'
),
m AS (
  SELECT owner_id, date, 'Variable Spend' AS label, CAST(variable_spend AS DOUBLE) AS v FROM days
  UNION ALL SELECT owner_id, date, 'Moving Minutes', moving_minutes FROM days
  UNION ALL SELECT owner_id, date, 'Sleep Hours', sleep_hours FROM days
  UNION ALL SELECT owner_id, date, 'Resting Heart Rate', resting_heart_rate FROM days
  UNION ALL SELECT owner_id, date, 'Weight', weight FROM days
)
SELECT x.owner_id, x.label AS measure_a, y.label AS measure_b, count(*) AS days,
       CASE WHEN min(x.v) < max(x.v) AND min(y.v) < max(y.v) THEN corr(x.v, y.v) END AS correlation
FROM m x JOIN m y ON x.owner_id = y.owner_id AND x.date = y.date AND x.label < y.label
WHERE x.v IS NOT NULL AND y.v IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

SKI_TRIP_COSTS_SQL = f"""
WITH days AS ({SKI_SEASON_DAILY_SQL}),
led AS (SELECT * FROM ({with_ledger(start="2022-11-01")} SELECT * FROM led)),
opened AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY owner_id ORDER BY date), 9) > 2 AS opens
  FROM days
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY owner_id ORDER BY date) AS trip FROM opened
),
trips AS (
  SELECT owner_id, min(date) AS first_day, max(date) AS last_day, count(*) AS ski_days,
         sum(elevation) AS elevation, max(max_speed) AS max_speed
  FROM numbered GROUP BY owner_id, trip
)
SELECT *, CAST(spend AS DOUBLE) / ski_days AS spend_per_ski_day
FROM (SELECT t.*, CAST(coalesce((SELECT sum(amount) FROM led l WHERE l.owner_id = t.owner_id
        AND is_variable AND l.date BETWEEN first_day AND last_day), 0) AS DECIMAL(18,2)) AS spend
      FROM trips t)"""
