"""Plain SQL statements of the finance jobs, for checking them (DuckDB)."""

from pursefit.plans.corrections_sql import LATEST

GROUP_BALANCES_SQL = """
SELECT owner_id, group_id, max(group_name) AS group_name,
       CAST(coalesce(sum(net_balance), 0) AS DECIMAL(18,2)) AS balance,
       count(*) FILTER (WHERE NOT is_payment) AS expenses,
       count(*) FILTER (WHERE is_payment) AS payments,
       count(*) FILTER (WHERE net_balance IS NULL) AS not_involved
FROM shared_expenses GROUP BY ALL"""

OWNER_SHARE_BY_MONTH_SQL = """
SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS month, category,
       CAST(sum(owed_share) AS DECIMAL(18,2)) AS owed,
       CAST(sum(paid_share) AS DECIMAL(18,2)) AS paid, count(*) AS expenses
FROM (SELECT DISTINCT * FROM shared_expenses)
WHERE NOT is_payment AND owed_share IS NOT NULL GROUP BY ALL"""

MONTHLY_CASH_FLOW_SQL = """
SELECT owner_id, account, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS outflow,
       CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0)
            - coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS net,
       count(*) AS rows
FROM bank_txns GROUP BY ALL"""

GROUP_SETTLE_UP_SQL = f"""{LATEST},
u AS (
  SELECT owner_id, group_id, unnest(users) AS u FROM latest
  WHERE deleted_at IS NULL AND group_id <> 0
),
b AS (
  SELECT owner_id, group_id, u.id AS user_id,
         sum(coalesce(TRY_CAST(u.net_balance AS DECIMAL(18,2)), 0)) AS balance
  FROM u WHERE u.id IS NOT NULL GROUP BY ALL
),
laid AS (
  SELECT *, sum(abs(balance)) OVER (PARTITION BY owner_id, group_id, balance < 0
            ORDER BY abs(balance) DESC, user_id ROWS UNBOUNDED PRECEDING) AS stop
  FROM b WHERE balance <> 0
)
SELECT d.owner_id, d.group_id, d.user_id AS payer_id, c.user_id AS payee_id,
       CAST(least(d.stop, c.stop) - greatest(d.stop + d.balance, c.stop - c.balance) AS DECIMAL(18,2))
         AS amount
FROM laid d JOIN laid c ON d.owner_id = c.owner_id AND d.group_id = c.group_id
WHERE d.balance < 0 AND c.balance > 0
  AND least(d.stop, c.stop) > greatest(d.stop + d.balance, c.stop - c.balance)"""
