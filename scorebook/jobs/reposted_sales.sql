-- Source transactions with more than three ledger entries.
SELECT source_system_id, source_system_txn_id, CAST(count(*) AS BIGINT) AS entries,
       min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id
FROM ledger WHERE source_system_txn_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 3
