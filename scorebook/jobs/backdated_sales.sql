-- Rows that arrived 30 or more days after their sale date.
WITH c AS (
    SELECT *, CASE WHEN tdate IS NULL THEN 'missing_date'
         WHEN (CASE WHEN regexp_full_match(tdate, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}') THEN try_cast(
        '20' || substr(tdate, 8, 2) || '-'
        || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                                   upper(substr(tdate, 4, 3))) AS VARCHAR), 2, '0')
        || '-' || substr(tdate, 1, 2) AS DATE) END) IS NULL THEN 'bad_date'
         WHEN trn_amount IS NULL THEN 'missing_amount'
         WHEN trn_amount <= 0 THEN 'non_positive_amount' END AS reject_reason,
           CASE WHEN regexp_full_match(tdate, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}') THEN try_cast(
        '20' || substr(tdate, 8, 2) || '-'
        || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                                   upper(substr(tdate, 4, 3))) AS VARCHAR), 2, '0')
        || '-' || substr(tdate, 1, 2) AS DATE) END AS sale_date
    FROM sales_feed
),
d AS (
    SELECT trn_ref_id, source_file, sale_date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date FROM c
)
SELECT trn_ref_id, source_file, sale_date, arrival_date,
       CAST(date_diff('day', sale_date, arrival_date) AS INTEGER) AS days_late
FROM d WHERE sale_date IS NOT NULL AND date_diff('day', sale_date, arrival_date) >= 30
