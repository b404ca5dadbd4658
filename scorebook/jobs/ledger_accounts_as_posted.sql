-- Every ledger entry with its account as it was described on the posting date.
WITH changes AS (
    SELECT acc_no, acc_name, acc_desc, acc_type, CAST(changed_at AS DATE) AS valid_from
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY acc_no, CAST(changed_at AS DATE) ORDER BY changed_at DESC) = 1
),
versions AS (
    SELECT *, lead(coalesce(valid_from, DATE '0001-01-01')) OVER (PARTITION BY acc_no ORDER BY valid_from NULLS FIRST) AS valid_until
    FROM (SELECT acc_no, acc_name, acc_desc, acc_type, CAST(NULL AS DATE) AS valid_from FROM accounts UNION ALL FROM changes)
),
entries AS (
    SELECT CAST(NULL AS BIGINT) AS batch_id, * FROM ledger UNION ALL BY NAME SELECT * FROM ledger_store
)
SELECT batch_id, txn_id, source_system_txn_id, voucher_code, txn_type, txn_date, e.acc_no, txn_amt, source_system_id,
       acc_name, acc_desc, acc_type, valid_from
FROM entries e LEFT JOIN versions v
  ON v.acc_no = e.acc_no AND e.txn_date >= coalesce(v.valid_from, DATE '0001-01-01')
 AND e.txn_date < coalesce(v.valid_until, DATE '9999-12-31')
