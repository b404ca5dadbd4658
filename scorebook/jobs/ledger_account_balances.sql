-- Entries, total and null amounts per ledger account.
WITH g AS (
    SELECT acc_no, CAST(count(*) AS BIGINT) AS entries, CAST(sum(txn_amt) AS DECIMAL(28, 2)) AS total_amt,
           CAST(count(*) FILTER (WHERE txn_amt IS NULL) AS BIGINT) AS null_amounts
    FROM ledger GROUP BY acc_no
)
SELECT g.acc_no, a.acc_name, g.entries, g.total_amt, g.null_amounts
FROM g LEFT JOIN accounts a ON a.acc_no = g.acc_no
