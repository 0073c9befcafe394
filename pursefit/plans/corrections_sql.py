"""Plain SQL statements of the correcting loads, for checking them (DuckDB)."""

from pursefit.plans.ledger_sql import with_ledger
from pursefit.sources.payloads_sql import (
    BANK_PAGE_VIOLATIONS_SQL, NORMALIZE_BANK_TRANSACTIONS_SQL, NORMALIZED_SHARED,
)

LOAD_BANK_BACKFILL_SQL = f"""
WITH bank_pages AS (SELECT * FROM bank_backfill_pages),
bad AS (
  SELECT landed_seq, position, list(reason ORDER BY reason) AS reasons
  FROM ({BANK_PAGE_VIOLATIONS_SQL}) GROUP BY ALL
),
el AS (
  SELECT landed_seq, CAST(i - 1 AS INTEGER) AS position, owner_id,
         transactions[i].transaction_id AS transaction_id
  FROM (SELECT *, unnest(range(1, len(transactions) + 1)) AS i FROM bank_pages)
),
j AS (
  SELECT el.*, coalesce(reasons, []) AS reasons,
         EXISTS (SELECT 1 FROM bank_txns b
                 WHERE b.owner_id = el.owner_id AND b.id = el.transaction_id) AS held
  FROM el LEFT JOIN bad USING (landed_seq, position)
),
k AS (
  SELECT *, count(*) FILTER (WHERE len(reasons) = 0) OVER (PARTITION BY owner_id, transaction_id)
              AS sound,
         row_number() OVER (PARTITION BY owner_id, transaction_id, len(reasons) = 0
                            ORDER BY landed_seq, position) AS place
  FROM j
)
SELECT landed_seq, position, owner_id, transaction_id, reasons,
       CASE WHEN coalesce(transaction_id, '') = '' THEN 'quarantined'
            WHEN len(reasons) > 0 AND (held OR sound > 0) THEN 'resolved'
            WHEN len(reasons) > 0 THEN 'quarantined'
            WHEN held OR place > 1 THEN 'duplicate' ELSE 'stored' END AS outcome
FROM k"""

LATEST = """
WITH landed AS (
  SELECT 0 AS later, * FROM expense_payloads UNION ALL BY NAME
  SELECT 1 AS later, * FROM expense_updates
),
latest AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY later DESC, landed_seq DESC) = 1
)"""

SYNC_SHARED_EXPENSES_SQL = f"""{LATEST}
SELECT owner_id, id, date, description, is_payment, cost, category, user_names, net_balance,
       paid_share, owed_share, group_id, group_name
FROM shared_expenses s
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.owner_id = s.owner_id AND l.id = s.id)
UNION ALL
SELECT owner_id, id, date, description, is_payment, cost, category, user_names, net_balance,
       paid_share, owed_share, group_id, group_name
FROM ({NORMALIZED_SHARED.replace("expense_payloads", "latest")} SELECT * FROM norm)"""

_LEDGER = with_ledger(start="2021-03-15").removeprefix("WITH ")
_MONTHLY = "SELECT owner_id, month, category, sum(amount) AS amount FROM led GROUP BY ALL"

# What the corrections add to the bank table, and the same sums over both versions.
RESTATED_SPEND_SQL = f"""
WITH older AS (
  SELECT n.* EXCLUDE (landed_seq, position)
  FROM (WITH bank_pages AS (SELECT * FROM bank_backfill_pages),
        {NORMALIZE_BANK_TRANSACTIONS_SQL.removeprefix("WITH ")}) n
  JOIN ({LOAD_BANK_BACKFILL_SQL}) o USING (landed_seq, position) WHERE outcome = 'stored'
),
longer AS (SELECT * FROM bank_txns UNION ALL BY NAME SELECT * FROM older),
newer AS (
  SELECT * EXCLUDE (landed_seq, position) FROM ({NORMALIZE_BANK_TRANSACTIONS_SQL}) n
  WHERE NOT EXISTS (SELECT 1 FROM ({BANK_PAGE_VIOLATIONS_SQL}) v
                    WHERE v.landed_seq = n.landed_seq AND v.position = n.position)
    AND NOT EXISTS (SELECT 1 FROM longer b WHERE b.owner_id = n.owner_id AND b.id = n.id)
  QUALIFY row_number() OVER (PARTITION BY owner_id, id ORDER BY landed_seq, position) = 1
),
corrected_bank AS (SELECT * FROM longer UNION ALL BY NAME SELECT * FROM newer),
corrected_shared AS (SELECT * FROM ({SYNC_SHARED_EXPENSES_SQL})),
a AS (SELECT * FROM (WITH {_LEDGER} {_MONTHLY})),
b AS (SELECT * FROM (WITH bank_txns AS (SELECT * FROM corrected_bank),
                          shared_expenses AS (SELECT * FROM corrected_shared), {_LEDGER} {_MONTHLY}))
SELECT owner_id, month, category, CAST(coalesce(sum(amount) FILTER (v = 'a'), 0) AS DECIMAL(18,2)) AS reported,
       CAST(coalesce(sum(amount) FILTER (v = 'b'), 0) AS DECIMAL(18,2)) AS corrected,
       CAST(corrected - reported AS DECIMAL(18,2)) AS change
FROM (SELECT 'a' AS v, * FROM a UNION ALL SELECT 'b', * FROM b) GROUP BY ALL"""
