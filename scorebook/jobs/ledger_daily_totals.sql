-- Sales posted, entries and total per day and source system.
SELECT txn_date, source_system_id, CAST(count(DISTINCT source_system_txn_id) AS BIGINT) AS sales,
       CAST(count(*) AS BIGINT) AS entries, CAST(sum(txn_amt) AS DECIMAL(28, 2)) AS total_amt
FROM ledger WHERE txn_date IS NOT NULL GROUP BY 1, 2
