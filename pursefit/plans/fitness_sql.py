"""Plain SQL statements of the fitness jobs, for checking them (DuckDB)."""

from pursefit.plans.ingest_sql import (
    INGEST_BODY_METRICS_SQL, INGEST_HEART_RATES_SQL, INGEST_SLEEPS_SQL,
)
from pursefit.sources.payloads_sql import HEART_ELEMENTS, METRIC_ELEMENTS

SKI_LOG = """
ski AS (
  SELECT owner_id, id, date,
         lower(replace(regexp_replace(regexp_replace(type, '([A-Z]+)([A-Z][a-z])', '\\1_\\2', 'g'),
                                      '([a-z0-9])([A-Z])', '\\1_\\2', 'g'), '-', '_')) AS type,
         total_elevation_gain * 3.280839895 AS total_elevation_gain,
         max_speed * 2.2369362921 AS max_speed
  FROM activities
  WHERE date BETWEEN DATE '2022-11-01' AND DATE '2023-07-05'
)"""

SKI_LOG_SQL = "WITH " + SKI_LOG + """
SELECT * FROM ski WHERE type IN ('alpine_ski', 'backcountry_ski', 'snowboard')"""

SKI_SEASON_DAILY_SQL = "WITH " + SKI_LOG + """,
d AS (
  SELECT owner_id, date, sum(coalesce(total_elevation_gain, 0)) AS elevation,
         max(max_speed) AS max_speed
  FROM ski WHERE type IN ('alpine_ski', 'backcountry_ski', 'snowboard') GROUP BY ALL
)
SELECT *, CAST(trunc(sum(elevation) OVER (PARTITION BY owner_id ORDER BY date
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS BIGINT) AS season_elevation
FROM d"""

ALL_VITALS = f"""
hr AS ({INGEST_HEART_RATES_SQL}),
sl AS ({INGEST_SLEEPS_SQL}),
bm AS ({INGEST_BODY_METRICS_SQL}),
v AS (
  SELECT owner_id, date, 'resting_heart_rate' AS type, resting_heart_rate AS value FROM hr
  UNION ALL SELECT owner_id, date, 'sleep_hours', minutes_asleep / 60 FROM sl
  UNION ALL SELECT owner_id, date, metric, value FROM bm WHERE metric IN ('weight', 'bmi')
),
vit AS (SELECT * FROM v WHERE date BETWEEN DATE '2023-04-12' AND DATE '2023-07-05')"""

VITALS_SQL = "WITH " + ALL_VITALS + "\nSELECT owner_id, date, type, value FROM vit"

VITALS_WIDE_SQL = "WITH " + ALL_VITALS + """
SELECT owner_id, date,
       avg(value) FILTER (WHERE type = 'resting_heart_rate') AS resting_heart_rate,
       avg(value) FILTER (WHERE type = 'sleep_hours') AS sleep_hours,
       avg(value) FILTER (WHERE type = 'weight') AS weight,
       avg(value) FILTER (WHERE type = 'bmi') AS bmi
FROM vit WHERE value IS NOT NULL GROUP BY ALL"""

LATEST_VITALS_SQL = "WITH " + ALL_VITALS + """
SELECT owner_id, type, max(date) AS date,
       max(value) FILTER (WHERE date = (SELECT max(date) FROM vit v2
                                         WHERE v2.owner_id = vit.owner_id AND v2.type = vit.type
                                           AND v2.value IS NOT NULL)) AS value
FROM vit WHERE value IS NOT NULL GROUP BY ALL"""

ACTIVITY_MONTHLY_SUMMARY_SQL = """
SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS month, type,
       count(*) AS activities, sum(distance / 1000) AS distance_km,
       sum(moving_time / 3600) AS moving_hours,
       coalesce(sum(total_elevation_gain), 0) AS elevation_m, max(max_speed) AS max_speed
FROM (SELECT DISTINCT * FROM activities) GROUP BY ALL"""

SLEEP_NIGHTLY_SQL = f"""
WITH s AS ({INGEST_SLEEPS_SQL})
SELECT owner_id, date, count(*) AS logs, sum(minutes_asleep) AS minutes_asleep,
       sum(minutes_asleep) / 60 AS hours_asleep,
       sum(epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS in_bed_minutes,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM s GROUP BY ALL"""

HEART_ZONE_WEEKLY_SQL = "WITH " + HEART_ELEMENTS + """,
newest AS (
  SELECT * FROM hz QUALIFY row_number() OVER (PARTITION BY owner_id, date
                                              ORDER BY landed_seq DESC, position DESC) = 1
)
SELECT owner_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS days,
       coalesce(sum(fat_burn), 0) AS fat_burn, coalesce(sum(cardio), 0) AS cardio,
       coalesce(sum(peak), 0) AS peak, avg(resting_heart_rate) AS resting_heart_rate
FROM newest GROUP BY ALL"""

BODY_METRICS_DAILY_SQL = "WITH " + METRIC_ELEMENTS + """,
newest AS (
  SELECT * FROM ms WHERE metric IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY owner_id, metric, date
                             ORDER BY landed_seq DESC, position DESC) = 1
)
SELECT owner_id, date,
       max(value) FILTER (WHERE metric = 'distance') AS distance,
       max(value) FILTER (WHERE metric = 'weight') AS weight,
       max(value) FILTER (WHERE metric = 'fat') AS fat,
       max(value) FILTER (WHERE metric = 'bmi') AS bmi
FROM newest GROUP BY ALL"""
