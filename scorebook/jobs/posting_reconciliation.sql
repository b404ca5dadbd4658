-- Per arrived file: input, valid and rejected rows, entries and posted amount.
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
SELECT source_file,
       bool_or(lower(source_file) LIKE '%.parquet' OR lower(source_file) LIKE '%.avro') AS accepted,
       CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected_rows,
       CAST(3 * count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS entries,
       CAST(sum(trn_amount) FILTER (WHERE reject_reason IS NULL) AS DECIMAL(28, 2)) AS posted_amount
FROM c GROUP BY source_file
