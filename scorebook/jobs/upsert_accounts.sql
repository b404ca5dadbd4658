-- Chart of accounts with the newest whole-row update of each key applied.
WITH u AS (SELECT DISTINCT * FROM account_updates),
latest AS (
    SELECT acc_no, acc_name, acc_desc, acc_type FROM u
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY acc_no)
)
SELECT acc_no, acc_name, acc_desc, acc_type FROM accounts WHERE acc_no NOT IN (SELECT acc_no FROM latest)
UNION ALL
SELECT acc_no, acc_name, acc_desc, acc_type FROM latest
