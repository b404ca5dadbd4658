-- Runs of missing ledger ids between the lowest and highest.
WITH ids AS (SELECT DISTINCT txn_id FROM ledger WHERE txn_id IS NOT NULL),
n AS (SELECT txn_id, lead(txn_id) OVER (ORDER BY txn_id) AS nxt FROM ids)
SELECT CAST(txn_id + 1 AS BIGINT) AS gap_start, CAST(nxt - 1 AS BIGINT) AS gap_end,
       CAST(nxt - txn_id - 1 AS BIGINT) AS missing
FROM n WHERE nxt > txn_id + 1
