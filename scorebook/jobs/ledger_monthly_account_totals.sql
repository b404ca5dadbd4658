-- Entries and total per calendar month and account.
SELECT strftime(txn_date, '%Y-%m') AS month, acc_no, CAST(count(*) AS BIGINT) AS entries,
       CAST(sum(txn_amt) AS DECIMAL(28, 2)) AS total_amt
FROM ledger WHERE txn_date IS NOT NULL AND acc_no IS NOT NULL GROUP BY 1, 2
