"""Plain SQL statements of the ledger jobs, for checking them.

They state each result with direct joins and no bucketing, over views named
like the tables (``bank_txns``, ``shared_expenses``), in the DuckDB dialect.
The default parameters and the 2023-07-05 run date are written in.
"""

# Bank rows whose id settled an outgoing repayment, and the pairs themselves.
_SETTLE_PAIRS = """
settle_pairs AS (
  SELECT b.owner_id, b.id AS bank_id, b.date AS bank_date, b.amount,
         s.id AS shared_id, s.date AS shared_date, s.net_balance, s.description,
         CAST(datediff('day', s.date, b.date) AS INTEGER) AS lag_days
  FROM bank_txns b JOIN shared_expenses s ON b.owner_id = s.owner_id
  WHERE b.account = 'everyday_checking' AND b.name = 'PeerPay' AND b.amount > 0
    AND s.is_payment AND s.net_balance > 0
    AND abs(s.net_balance - b.amount) <= 1
    AND datediff('day', s.date, b.date) BETWEEN 0 AND 2
)"""

_STAGES = _SETTLE_PAIRS + """,
b0 AS (
  SELECT b.*, row_number() OVER () AS rid FROM bank_txns b
  WHERE NOT EXISTS (SELECT 1 FROM settle_pairs t
                    WHERE t.owner_id = b.owner_id AND t.bank_id = b.id)
),
j5 AS (
  SELECT b.rid, s.id AS sid, s.net_balance AS nb,
         abs(s.net_balance - b.amount) AS gap, datediff('day', s.date, b.date) AS lag
  FROM b0 b JOIN shared_expenses s ON b.owner_id = s.owner_id
  WHERE b.account = 'everyday_checking' AND b.name = 'PeerPay' AND b.amount < 0
    AND s.is_payment AND s.net_balance < 0
    AND abs(s.net_balance - b.amount) <= 1010
    AND datediff('day', s.date, b.date) BETWEEN 0 AND 20
),
j5best AS (
  SELECT rid, arg_min(sid, (gap, lag, sid)) AS sid, arg_min(nb, (gap, lag, sid)) AS nb
  FROM j5 GROUP BY rid
),
b1 AS (
  SELECT b.owner_id, b.id, b.name, b.date, b.category, b.merchant_name, b.account,
         CAST(coalesce(b.amount - j.nb, b.amount, 0) AS DECIMAL(18,2)) AS amount,
         j.sid AS matched_shared_id, b.rid
  FROM b0 b LEFT JOIN j5best j ON b.rid = j.rid
),
ex AS (
  SELECT * FROM shared_expenses
  WHERE net_balance IS NOT NULL AND NOT is_payment AND paid_share > 0
),
j6 AS (
  SELECT b.*, e.id AS e_id, e.category AS e_cat, e.net_balance AS e_net,
         abs(e.paid_share - b.amount) AS gap,
         abs(datediff('day', e.date, b.date)) AS alag
  FROM b1 b LEFT JOIN ex e ON b.owner_id = e.owner_id
   AND b.name IS NOT NULL AND b.name <> 'PeerPay' AND (
       (lower(substr(b.name, 1, 6)) = 'bazaar' AND abs(e.paid_share - b.amount) <= 15
        AND datediff('day', e.date, b.date) BETWEEN -1 AND 1)
    OR (b.name = 'Cashed Check Adjustment' AND abs(e.paid_share - b.amount) <= 5
        AND datediff('day', e.date, b.date) BETWEEN -15 AND 15)
    OR (b.category = e.category AND abs(e.paid_share - b.amount) <= 5
        AND datediff('day', e.date, b.date) BETWEEN -1 AND 1))
),
b2 AS (
  SELECT owner_id, id, name, date,
         CASE WHEN e_id IS NULL THEN category ELSE coalesce(e_cat, category) END AS category,
         merchant_name, account,
         CAST(CASE WHEN e_id IS NULL THEN amount ELSE e_net END AS DECIMAL(18,2)) AS amount,
         e_id AS group_shared_id
  FROM j6 {best_filter}
),
b3 AS (
  SELECT owner_id, id, name, date, category, merchant_name, account, amount FROM b2
  UNION ALL
  SELECT owner_id, CAST(id AS VARCHAR), description, date, category, NULL, 'splitwise',
         owed_share
  FROM shared_expenses
  WHERE net_balance IS NOT NULL AND paid_share = 0 AND NOT is_payment
    AND date BETWEEN DATE '{start}' AND DATE '{end}'
),
b4 AS (
  SELECT * FROM b3
  WHERE NOT coalesce(name IN ('HOMESAFE INSURANCE', 'AUTOSURE')
                     OR starts_with(name, 'Bazaar Tips'), false)
),
b5 AS (SELECT * FROM b4 WHERE date BETWEEN DATE '{start}' AND DATE '{end}'),
led AS (
  SELECT owner_id, id, name, date, category, merchant_name, account, amount,
         NOT coalesce(category IN ('income', 'transfer', 'housing'), false) AS is_variable,
         CAST(date_trunc('week', date) AS DATE) AS week,
         CAST(date_trunc('month', date) AS DATE) AS month
  FROM b5
)"""

_BEST = """
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY gap NULLS LAST, alag, e_id) = 1"""


def with_ledger(start: str = "2023-04-12", end: str = "2023-07-05", best: bool = False) -> str:
    return "WITH " + _STAGES.format(start=start, end=end, best_filter=_BEST if best else "")


MATCH_SETTLEMENTS_SQL = "WITH " + _SETTLE_PAIRS + "\nSELECT * FROM settle_pairs"

NET_WALLET_INFLOWS_SQL = with_ledger() + """
SELECT owner_id, id, name, date, category, merchant_name, account, amount, matched_shared_id
FROM b1"""

APPLY_GROUP_SHARES_SQL = with_ledger() + "\nSELECT * FROM b2"

LEDGER_SQL = with_ledger() + "\nSELECT * FROM led"

LEDGER_BEST_MATCH_SQL = with_ledger(best=True) + "\nSELECT * FROM led"

WEEKLY_VARIABLE_SPEND_SQL = with_ledger() + """
SELECT owner_id, week, category, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM led WHERE is_variable AND category IS NOT NULL
GROUP BY ALL"""

TRAILING_SPEND_BY_CATEGORY_SQL = with_ledger() + """,
t AS (
  SELECT owner_id, category,
    CAST(coalesce(sum(amount) FILTER (WHERE date >= DATE '2023-06-28'), 0) AS DECIMAL(18,2)) AS week_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE date >= DATE '2023-04-12'), 0) AS DECIMAL(18,2)) AS quarter_amount
  FROM led GROUP BY ALL
)
SELECT *, CAST(week_amount AS DOUBLE) - CAST(quarter_amount AS DOUBLE) / 12 AS delta FROM t"""

RECENT_TRANSACTIONS_SQL = with_ledger() + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY date DESC,
         id ASC NULLS FIRST, amount ASC NULLS FIRST, category ASC NULLS FIRST,
         name ASC NULLS FIRST, account ASC NULLS FIRST, merchant_name ASC NULLS FIRST) AS rank
  FROM led
)
SELECT owner_id, CAST(rank AS INTEGER) AS rank, date, name, account, category,
       CAST(trunc(amount) AS BIGINT) AS amount
FROM r WHERE rank <= 50"""

MONTHLY_CATEGORY_SPEND_SQL = with_ledger(start="2022-03-16") + """
SELECT owner_id, month, category, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       count(*) AS rows, bool_or(is_variable) AS variable
FROM led GROUP BY ALL"""

UNMATCHED_REPAYMENTS_SQL = with_ledger() + """,
reps AS (
  SELECT * FROM shared_expenses
  WHERE is_payment AND net_balance IS NOT NULL AND net_balance <> 0
)
SELECT r.owner_id, r.id, r.date, r.net_balance, r.description
FROM reps r
WHERE (r.net_balance > 0 AND NOT EXISTS (
        SELECT 1 FROM bank_txns b
        WHERE b.owner_id = r.owner_id AND b.account = 'everyday_checking'
          AND b.name = 'PeerPay' AND b.amount > 0
          AND abs(r.net_balance - b.amount) <= 1
          AND datediff('day', r.date, b.date) BETWEEN 0 AND 2))
   OR (r.net_balance < 0 AND NOT EXISTS (
        SELECT 1 FROM b0 b
        WHERE b.owner_id = r.owner_id AND b.account = 'everyday_checking'
          AND b.name = 'PeerPay' AND b.amount < 0
          AND abs(r.net_balance - b.amount) <= 1010
          AND datediff('day', r.date, b.date) BETWEEN 0 AND 20))"""

_AUDIT_STAGES = """,
st AS (
  SELECT 'input' AS stage, 1 AS stage_order, owner_id, amount FROM bank_txns
  UNION ALL SELECT 'settlements_dropped', 2, owner_id, amount FROM b0
  UNION ALL SELECT 'inflows_netted', 3, owner_id, amount FROM b1
  UNION ALL SELECT 'group_shares', 4, owner_id, amount FROM b2
  UNION ALL SELECT 'shares_appended', 5, owner_id, amount FROM b3
  UNION ALL SELECT 'names_excluded', 6, owner_id, amount FROM b4
  UNION ALL SELECT 'windowed', 7, owner_id, amount FROM b5
),
grid AS (
  SELECT o.owner_id, s.stage, s.stage_order
  FROM (SELECT DISTINCT owner_id FROM bank_txns) o,
       (SELECT DISTINCT stage, stage_order FROM st) s
),
agg AS (
  SELECT g.owner_id, g.stage, g.stage_order,
         count(st.owner_id) AS rows,
         CAST(coalesce(sum(st.amount), 0) AS DECIMAL(18,2)) AS total
  FROM grid g LEFT JOIN st ON st.owner_id = g.owner_id AND st.stage = g.stage
  GROUP BY ALL
)
SELECT owner_id, stage, CAST(stage_order AS INTEGER) AS stage_order, rows, total,
       rows - lag(rows) OVER (PARTITION BY owner_id ORDER BY stage_order) AS rows_delta,
       CAST(total - lag(total) OVER (PARTITION BY owner_id ORDER BY stage_order)
            AS DECIMAL(18,2)) AS total_delta
FROM agg"""

LEDGER_DRIFT_SQL = with_ledger(start="2022-03-16") + """,
d AS (
  SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS month, category AS stored,
         CASE WHEN e_id IS NULL THEN category ELSE coalesce(e_cat, category) END AS final,
         CASE WHEN e_id IS NULL THEN amount ELSE e_net END AS amount
  FROM j6
  WHERE date BETWEEN DATE '2022-03-16' AND DATE '2023-07-05'
    AND NOT coalesce(name IN ('HOMESAFE INSURANCE', 'AUTOSURE')
                     OR starts_with(name, 'Bazaar Tips'), false)
)
SELECT owner_id, month, count(*) AS rows,
       count(*) FILTER (WHERE stored IS DISTINCT FROM final) AS differing,
       count(*) FILTER (WHERE stored IS DISTINCT FROM final AND stored IS NULL) AS filled,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE stored IS DISTINCT FROM final), 0)
            AS DECIMAL(18,2)) AS differing_amount,
       count(*) FILTER (WHERE stored IS DISTINCT FROM final) / count(*) AS drift
FROM d GROUP BY ALL"""

RECONCILIATION_AUDIT_SQL = with_ledger() + _AUDIT_STAGES

DAILY_SPEND_CALENDAR_SQL = with_ledger() + """,
days AS (
  SELECT o.owner_id, CAST(d.date AS DATE) AS date
  FROM (SELECT DISTINCT owner_id FROM led) o,
       generate_series(DATE '2023-04-12', DATE '2023-07-05', INTERVAL 1 DAY) d(date)
),
daily AS (
  SELECT owner_id, date, sum(amount) AS spend,
         sum(amount) FILTER (WHERE is_variable) AS variable_spend
  FROM led GROUP BY ALL
)
SELECT d.owner_id, d.date, CAST(date_trunc('week', d.date) AS DATE) AS week,
       CAST(date_trunc('month', d.date) AS DATE) AS month,
       CAST(date_trunc('quarter', d.date) AS DATE) AS quarter,
       CAST(coalesce(s.spend, 0) AS DECIMAL(18,2)) AS spend,
       CAST(coalesce(s.variable_spend, 0) AS DECIMAL(18,2)) AS variable_spend
FROM days d LEFT JOIN daily s ON s.owner_id = d.owner_id AND s.date = d.date"""
