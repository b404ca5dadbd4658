-- Highest ledger id (0 when empty) and the entry count.
SELECT CAST(coalesce(max(txn_id), 0) AS BIGINT) AS max_txn_id, CAST(count(*) AS BIGINT) AS entries FROM ledger
