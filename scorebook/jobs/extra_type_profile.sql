-- Raw extra_type values with counts and how the reports read them.
SELECT extra_type, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN extra_type IS NULL OR extra_type IN ('', 'NA') THEN 'ordinary' ELSE extra_type END AS reads_as
FROM deliveries GROUP BY extra_type
