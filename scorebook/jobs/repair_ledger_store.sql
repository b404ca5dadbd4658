-- Each stored entry once, by its first copy, numbered on from the ledger's highest id.
WITH copies AS (
    SELECT *, row_number() OVER (alike ORDER BY batch_id, txn_id) AS copy_no, count(*) OVER alike AS copies
    FROM ledger_store
    WINDOW alike AS (PARTITION BY source_system_txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt, source_system_id,
                     CASE WHEN source_system_txn_id IS NULL OR acc_no IS NULL THEN txn_id END)
)
SELECT (SELECT coalesce(max(txn_id), 0) FROM ledger) + row_number() OVER (
           ORDER BY batch_id NULLS FIRST, txn_id NULLS FIRST, source_system_txn_id NULLS FIRST, voucher_code NULLS FIRST,
                    txn_type NULLS FIRST, txn_date NULLS FIRST, acc_no NULLS FIRST, txn_amt NULLS FIRST, source_system_id NULLS FIRST
       ) AS txn_id,
       source_system_txn_id, voucher_code, txn_type, txn_date, acc_no, txn_amt, source_system_id, batch_id, txn_id AS old_txn_id, copies
FROM copies
WHERE copy_no = 1
