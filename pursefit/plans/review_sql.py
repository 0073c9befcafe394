"""Plain SQL statement of the review summary, for checking it (DuckDB)."""

from pursefit.plans.fitness_sql import ALL_VITALS, SKI_LOG
from pursefit.plans.ledger_sql import with_ledger

REVIEW_SUMMARY_SQL = with_ledger() + "," + SKI_LOG + "," + ALL_VITALS + """,
sq AS (SELECT * FROM ski WHERE type IN ('alpine_ski', 'backcountry_ski', 'snowboard')),
owners AS (SELECT owner_id FROM sq UNION SELECT owner_id FROM led UNION SELECT owner_id FROM vit),
sk AS (
  SELECT owner_id, count(DISTINCT date) AS ski_days,
         count(DISTINCT date) FILTER (WHERE type = 'backcountry_ski') AS tour_days,
         max(max_speed) AS max_speed, coalesce(sum(total_elevation_gain), 0) AS elevation,
         CASE WHEN count(*) FILTER (WHERE type = 'alpine_ski') > 0 THEN
           coalesce(sum(total_elevation_gain) FILTER (WHERE type = 'alpine_ski'), 0)
           / count(*) FILTER (WHERE type = 'alpine_ski') END AS elevation_per_alpine
  FROM sq GROUP BY owner_id
),
sp AS (
  SELECT owner_id,
    sum(amount) FILTER (WHERE category = 'restaurants' AND date >= DATE '2023-06-28') AS wr,
    sum(amount) FILTER (WHERE category = 'restaurants' AND date >= DATE '2023-04-12') AS qr,
    sum(amount) FILTER (WHERE is_variable AND date >= DATE '2023-06-28') AS wv,
    sum(amount) FILTER (WHERE is_variable AND date >= DATE '2023-04-12') AS qv
  FROM led GROUP BY owner_id
),
lv AS (
  SELECT owner_id, type, arg_max(value, (date, value)) AS value
  FROM vit WHERE value IS NOT NULL GROUP BY ALL
)
SELECT o.owner_id, sk.ski_days, sk.tour_days, sk.max_speed, coalesce(sk.elevation, 0) AS elevation,
       sk.elevation_per_alpine,
       CAST(coalesce(sp.wr, 0) AS DECIMAL(18,2)) AS week_restaurants,
       CAST(coalesce(sp.qr, 0) AS DECIMAL(18,2)) AS quarter_restaurants,
       CAST(coalesce(sp.wr, 0) AS DOUBLE) - CAST(coalesce(sp.qr, 0) AS DOUBLE) / 12 AS restaurant_delta,
       CAST(coalesce(sp.wv, 0) AS DECIMAL(18,2)) AS week_variable,
       CAST(coalesce(sp.qv, 0) AS DECIMAL(18,2)) AS quarter_variable,
       CAST(coalesce(sp.wv, 0) AS DOUBLE) - CAST(coalesce(sp.qv, 0) AS DOUBLE) / 12 AS variable_delta,
       (SELECT value FROM lv WHERE lv.owner_id = o.owner_id AND type = 'resting_heart_rate') AS latest_resting_heart_rate,
       (SELECT value FROM lv WHERE lv.owner_id = o.owner_id AND type = 'sleep_hours') AS latest_sleep_hours,
       (SELECT value FROM lv WHERE lv.owner_id = o.owner_id AND type = 'weight') AS latest_weight,
       (SELECT value FROM lv WHERE lv.owner_id = o.owner_id AND type = 'bmi') AS latest_bmi
FROM owners o LEFT JOIN sk ON sk.owner_id = o.owner_id LEFT JOIN sp ON sp.owner_id = o.owner_id"""
