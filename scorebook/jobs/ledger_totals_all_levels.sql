-- Ledger totals by month, account and source system, with every subtotal.
SELECT grouping(month) = 0 AS by_month, grouping(acc_no) = 0 AS by_account, grouping(source_system_id) = 0 AS by_system,
       month, acc_no, source_system_id, count(*) AS entries, CAST(sum(txn_amt) AS DECIMAL(28, 2)) AS total_amt
FROM (SELECT *, strftime(txn_date, '%Y-%m') AS month FROM ledger)
GROUP BY CUBE (month, acc_no, source_system_id)
HAVING count(*) > 0
