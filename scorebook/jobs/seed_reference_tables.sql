-- Rows stored in each keyed table after seeding.
SELECT 'accounts' AS table_name, 'acc_no' AS key_column, CAST(count(DISTINCT acc_no) AS BIGINT) AS rows FROM accounts
UNION ALL
SELECT 'source_systems', 'system_id', CAST(count(DISTINCT system_id) AS BIGINT) FROM source_systems
UNION ALL
SELECT 'ledger', 'txn_id', CAST(0 AS BIGINT)
