"""Plain SQL statements of the payload jobs, for checking them.

DuckDB dialect over views named like the tables.  Elements are numbered
from 0 within their array, as the jobs number them.
"""

BANK_ELEMENTS = """
el AS (
  SELECT landed_seq, owner_id, account, i - 1 AS position, transactions[i] AS t
  FROM (SELECT *, unnest(range(1, len(transactions) + 1)) AS i FROM bank_pages)
)"""

# Reduced bank rules and the winning rule of every element.
BANK_RULES = """
r AS (
  SELECT field, value,
         first(category ORDER BY category_rank, category) AS category,
         min(category_rank) AS category_rank,
         CASE WHEN field = 'transaction_id' THEN 1 WHEN field = 'name' THEN 2
              WHEN field LIKE 'personal_finance_category.%' THEN 3 ELSE 4 END AS field_rank,
         CASE WHEN field LIKE 'personal_finance_category.%' THEN 'personal_finance_category'
              WHEN field LIKE 'category.%' THEN 'category' ELSE field END AS field_group
  FROM category_rules
  WHERE source = 'bank' AND value IS NOT NULL AND field IN (
    'transaction_id', 'name', 'personal_finance_category.primary',
    'personal_finance_category.detailed', 'category.0', 'category.1', 'category.2')
  GROUP BY field, value
),
probe AS (
  SELECT landed_seq, position, 'transaction_id' AS f, t.transaction_id AS v FROM el
  UNION ALL SELECT landed_seq, position, 'name', t.name FROM el
  UNION ALL SELECT landed_seq, position, 'personal_finance_category.primary',
                   t.personal_finance_category.primary FROM el
  UNION ALL SELECT landed_seq, position, 'personal_finance_category.detailed',
                   t.personal_finance_category.detailed FROM el
  UNION ALL SELECT landed_seq, position, 'category.0', t.category[1] FROM el
  UNION ALL SELECT landed_seq, position, 'category.1', t.category[2] FROM el
  UNION ALL SELECT landed_seq, position, 'category.2', t.category[3] FROM el
),
win AS (
  SELECT p.landed_seq, p.position,
         first(r.category ORDER BY r.field_rank, r.category_rank, r.category) AS category,
         first(r.field_group ORDER BY r.field_rank, r.category_rank, r.category) AS field_group
  FROM probe p JOIN r ON r.field = p.f AND r.value = p.v
  GROUP BY p.landed_seq, p.position
),
cat AS (
  SELECT el.*, win.category, win.field_group
  FROM el LEFT JOIN win ON el.landed_seq = win.landed_seq AND el.position = win.position
)"""

CATEGORIZE_TRANSACTIONS_SQL = "WITH " + BANK_ELEMENTS + "," + BANK_RULES + """
SELECT landed_seq, CAST(position AS INTEGER) AS position, t.transaction_id AS transaction_id,
       category
FROM cat"""

NORMALIZE_BANK_TRANSACTIONS_SQL = "WITH " + BANK_ELEMENTS + "," + BANK_RULES + """
SELECT landed_seq, CAST(position AS INTEGER) AS position, owner_id, t.transaction_id AS id,
       t.name AS name, CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) AS date, category,
       t.merchant_name AS merchant_name, account, t.amount AS amount
FROM cat"""

RULE_HIT_REPORT_SQL = "WITH " + BANK_ELEMENTS + "," + BANK_RULES + """
SELECT category, field_group, count(*) AS transactions FROM cat GROUP BY ALL"""

RECATEGORIZED_TRANSACTIONS_SQL = "WITH " + BANK_ELEMENTS + "," + BANK_RULES + """,
firsts AS (
  SELECT owner_id, t.transaction_id AS id,
         first(category ORDER BY landed_seq, position) AS rule_category
  FROM cat GROUP BY ALL
)
SELECT DISTINCT b.owner_id, b.id, b.category AS stored_category, f.rule_category
FROM bank_txns b JOIN firsts f ON b.owner_id = f.owner_id AND b.id = f.id
WHERE b.category IS DISTINCT FROM f.rule_category"""

BANK_PAGE_VIOLATIONS_SQL = "WITH " + BANK_ELEMENTS + """
SELECT landed_seq, CAST(position AS INTEGER) AS position, owner_id,
       t.transaction_id AS transaction_id, reason
FROM (
  SELECT *, 'null_id' AS reason FROM el
  WHERE t.transaction_id IS NULL OR t.transaction_id = ''
  UNION ALL SELECT *, 'bad_date' FROM el
  WHERE try_strptime(t.date, '%Y-%m-%d') IS NULL OR length(t.date) <> 10
  UNION ALL SELECT *, 'null_amount' FROM el WHERE t.amount IS NULL
)"""

PAGE_COMPLETENESS_SQL = """
SELECT owner_id, account, request_id, count(*) AS pages,
       CAST(sum(coalesce(len(transactions), 0)) AS BIGINT) AS fetched,
       arg_max(total_transactions, page_offset) AS expected,
       max(page_offset) + arg_max(coalesce(len(transactions), 0), page_offset) AS next_offset,
       sum(coalesce(len(transactions), 0)) >= arg_max(total_transactions, page_offset) AS complete
FROM bank_pages GROUP BY ALL"""

CATEGORY_RULE_TABLE_SQL = """
SELECT source, field, value,
       first(category ORDER BY category_rank, category) AS category,
       min(category_rank) AS category_rank,
       CAST(CASE WHEN source = 'bank' THEN
                   CASE WHEN field = 'transaction_id' THEN 1 WHEN field = 'name' THEN 2
                        WHEN field IN ('personal_finance_category.primary',
                                       'personal_finance_category.detailed') THEN 3
                        WHEN field IN ('category.0', 'category.1', 'category.2') THEN 4 END
                 WHEN source = 'shared' AND field = 'category' THEN 1 END AS INTEGER) AS field_rank,
       count(DISTINCT category) AS listed_in
FROM category_rules WHERE value IS NOT NULL GROUP BY ALL"""

SHARED_LABELS = """
labels AS (
  SELECT value AS label, first(category ORDER BY category_rank, category) AS category
  FROM category_rules
  WHERE source = 'shared' AND field = 'category' AND value IS NOT NULL
  GROUP BY value
)"""

CATEGORIZE_SHARED_LABELS_SQL = "WITH " + SHARED_LABELS + """
SELECT d.label, l.category
FROM (SELECT DISTINCT category.name AS label FROM expense_payloads
      WHERE category.name IS NOT NULL) d
LEFT JOIN labels l ON l.label = d.label"""

NORMALIZED_SHARED = "WITH " + SHARED_LABELS + """,
g AS (SELECT owner_id, id, arg_max(name, landed_seq) AS name FROM expense_groups GROUP BY ALL),
e AS (
  SELECT p.*, list_filter(p.users, lambda u: u.id = p.owner_id)[1] AS own
  FROM expense_payloads p WHERE deleted_at IS NULL
),
norm AS (
  SELECT e.landed_seq, e.owner_id, e.id, CAST(substr(e.date, 1, 10) AS DATE) AS date,
         e.description, e.payment AS is_payment,
         TRY_CAST(trim(e.cost) AS DECIMAL(18,2)) AS cost, l.category,
         list_transform(e.users, lambda u: u.first_name) AS user_names,
         TRY_CAST(trim(e.own.net_balance) AS DECIMAL(18,2)) AS net_balance,
         TRY_CAST(trim(e.own.paid_share) AS DECIMAL(18,2)) AS paid_share,
         TRY_CAST(trim(e.own.owed_share) AS DECIMAL(18,2)) AS owed_share,
         g.id AS group_id, g.name AS group_name
  FROM e
  LEFT JOIN labels l ON l.label = e.category.name
  LEFT JOIN g ON g.owner_id = e.owner_id AND g.id = e.group_id AND e.group_id <> 0
)"""

NORMALIZE_SHARED_EXPENSES_SQL = NORMALIZED_SHARED + "\nSELECT * FROM norm"

EXPENSE_REVISIONS_SQL = """
WITH latest AS (
  SELECT owner_id, id, arg_max(deleted_at, landed_seq) AS deleted_at,
         arg_max(TRY_CAST(trim(cost) AS DECIMAL(18,2)), landed_seq) AS source_cost,
         arg_max(description, landed_seq) AS source_description,
         max(landed_seq) AS seq
  FROM expense_payloads GROUP BY ALL
),
st AS (SELECT DISTINCT owner_id, id, cost, description FROM shared_expenses)
SELECT st.owner_id, st.id,
       CASE WHEN l.deleted_at IS NOT NULL THEN 'deleted' ELSE 'changed' END AS status,
       st.cost AS stored_cost, l.source_cost, st.description AS stored_description,
       l.source_description
FROM st JOIN latest l ON st.owner_id = l.owner_id AND st.id = l.id
WHERE l.deleted_at IS NOT NULL OR l.source_cost IS DISTINCT FROM st.cost
   OR l.source_description IS DISTINCT FROM st.description"""

NORMALIZE_ACTIVITIES_SQL = """
SELECT landed_seq, owner_id, id, TRY_CAST(substr(start_date_local, 1, 10) AS DATE) AS date,
       CAST(TRY_CAST(start_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_date,
       name, type, distance, moving_time, elapsed_time, total_elevation_gain, elev_high,
       elev_low, average_speed, max_speed
FROM activity_payloads"""

HEART_ELEMENTS = """
hel AS (
  SELECT landed_seq, owner_id, i - 1 AS position, activities_heart[i] AS e
  FROM (SELECT *, unnest(range(1, len(activities_heart) + 1)) AS i FROM heart_payloads)
),
hz AS (
  SELECT landed_seq, CAST(position AS INTEGER) AS position, owner_id,
         CAST(try_strptime(e.dateTime, '%Y-%m-%d') AS DATE) AS date,
         list_filter(e.value.heartRateZones, lambda z: z.name = 'Fat Burn')[-1].minutes AS fat_burn,
         list_filter(e.value.heartRateZones, lambda z: z.name = 'Cardio')[-1].minutes AS cardio,
         list_filter(e.value.heartRateZones, lambda z: z.name = 'Peak')[-1].minutes AS peak,
         e.value.restingHeartRate AS resting_heart_rate
  FROM hel
)"""

SLEEP_ELEMENTS = """
sel AS (
  SELECT landed_seq, owner_id, i - 1 AS position, sleep[i] AS s
  FROM (SELECT *, unnest(range(1, len(sleep) + 1)) AS i FROM sleep_payloads)
),
sl AS (
  SELECT landed_seq, CAST(position AS INTEGER) AS position, owner_id,
         CAST(try_strptime(s.dateOfSleep, '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(s.startTime AS TIMESTAMP) AS start_time,
         TRY_CAST(s.endTime AS TIMESTAMP) AS end_time,
         s.efficiency AS efficiency, s.minutesAsleep AS minutes_asleep,
         s.awakeningsCount AS awakenings_count
  FROM sel
)"""

METRIC_ELEMENTS = """
mel AS (
  SELECT landed_seq, owner_id, resource, i - 1 AS position, series[i] AS v
  FROM (SELECT *, unnest(range(1, len(series) + 1)) AS i FROM metric_payloads)
),
ms AS (
  SELECT landed_seq, CAST(position AS INTEGER) AS position, owner_id,
         CASE resource WHEN 'activities/distance' THEN 'distance' WHEN 'body/weight' THEN 'weight'
                       WHEN 'body/fat' THEN 'fat' WHEN 'body/bmi' THEN 'bmi' END AS metric,
         CAST(try_strptime(v.dateTime, '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN isnan(TRY_CAST(trim(v.value) AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(trim(v.value) AS DOUBLE) END AS value
  FROM mel
)"""

NORMALIZE_HEART_ZONES_SQL = "WITH " + HEART_ELEMENTS + "\nSELECT * FROM hz"
NORMALIZE_SLEEP_SQL = "WITH " + SLEEP_ELEMENTS + "\nSELECT * FROM sl"
NORMALIZE_METRIC_SERIES_SQL = "WITH " + METRIC_ELEMENTS + "\nSELECT * FROM ms"

# Every match of a rule with a transaction, not only the winning one.
CATEGORY_RULE_COVERAGE_SQL = "WITH " + BANK_ELEMENTS + "," + BANK_RULES + """,
rule AS (
  SELECT category, field, value, min(category_rank) AS category_rank,
         CASE WHEN field = 'transaction_id' THEN 1 WHEN field = 'name' THEN 2
              WHEN field LIKE 'personal_finance_category.%' THEN 3 ELSE 4 END AS field_rank
  FROM category_rules WHERE source = 'bank' AND value IS NOT NULL GROUP BY ALL
),
st AS (SELECT row_number() OVER () AS n, id, name FROM bank_txns),
every AS (
  SELECT true AS landed, landed_seq AS a, position AS b, f, v FROM probe
  UNION ALL SELECT false, n, 0, 'transaction_id', id FROM st
  UNION ALL SELECT false, n, 0, 'name', name FROM st
),
hit AS (
  SELECT every.landed, rule.*,
         min(field_rank) OVER w AS best_field,
         min((field_rank, category_rank)) OVER w AS best
  FROM every JOIN rule ON field = f AND value = v WINDOW w AS (PARTITION BY every.landed, a, b)
),
c AS (
  SELECT category, field, value, landed,
         count(*) FILTER (WHERE field_rank > best_field) AS lf,
         count(*) FILTER (WHERE field_rank = best_field
                            AND (field_rank, category_rank) > best) AS lc,
         count(*) FILTER (WHERE (field_rank, category_rank) = best) AS d
  FROM hit GROUP BY ALL
)
SELECT r.category, r.field, r.value, coalesce(l.d, 0) AS landed_decided,
       coalesce(l.lf, 0) AS landed_lost_to_field, coalesce(l.lc, 0) AS landed_lost_to_category,
       CASE WHEN field_rank <= 2 THEN coalesce(s.d, 0) END AS stored_decided,
       CASE WHEN field_rank <= 2 THEN coalesce(s.lf, 0) END AS stored_lost_to_field,
       CASE WHEN field_rank <= 2 THEN coalesce(s.lc, 0) END AS stored_lost_to_category
FROM rule r
LEFT JOIN c l ON l.landed AND (l.category, l.field, l.value) = (r.category, r.field, r.value)
LEFT JOIN c s ON NOT s.landed AND (s.category, s.field, s.value) = (r.category, r.field, r.value)"""

# Every expected offset on its own line, and whether any page holds it.
BANK_PAGE_COVERAGE_SQL = """
WITH pages AS (
  SELECT 'bank_pages' AS source_table, * FROM bank_pages UNION ALL BY NAME
  SELECT 'bank_backfill_pages' AS source_table, * FROM bank_backfill_pages
),
req AS (
  SELECT source_table, owner_id, account, request_id,
         arg_max(total_transactions, (page_offset, landed_seq)) AS total
  FROM pages GROUP BY ALL
),
want AS (SELECT * EXCLUDE (total), unnest(range(0, total)) AS o FROM req),
have AS (
  SELECT DISTINCT source_table, owner_id, account, request_id,
         unnest(range(page_offset, page_offset + len(transactions))) AS o
  FROM pages
),
marked AS (
  SELECT want.*, have.o IS NOT NULL AS received
  FROM want LEFT JOIN have USING (source_table, owner_id, account, request_id, o)
),
runs AS (
  SELECT *, o - row_number() OVER (PARTITION BY source_table, owner_id, account, request_id, received
                                   ORDER BY o) AS run
  FROM marked
)
SELECT source_table, owner_id, account, request_id, min(o) AS from_offset, max(o) AS to_offset,
       received, count(*) AS transactions
FROM runs GROUP BY source_table, owner_id, account, request_id, received, run"""
