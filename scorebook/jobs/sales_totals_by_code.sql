-- Valid sales per voucher code.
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
)
SELECT code, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(trn_amount) AS DECIMAL(28, 2)) AS total_amount,
       CAST(sum(vat) AS DECIMAL(28, 2)) AS total_vat,
       CAST(sum(excise_duty) AS DECIMAL(28, 2)) AS total_excise
FROM c WHERE reject_reason IS NULL GROUP BY code
