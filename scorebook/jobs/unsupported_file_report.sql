-- Arrived files with a suffix the posting job cannot read.
WITH f AS (
    SELECT source_file, regexp_extract(source_file, '[^/]*$') AS base,
           CAST(count(*) AS BIGINT) AS rows, min(arrived_at) AS arrived_at
    FROM sales_feed
    WHERE NOT (lower(source_file) LIKE '%.parquet' OR lower(source_file) LIKE '%.avro')
    GROUP BY source_file
)
SELECT source_file, CASE WHEN contains(base, '.') THEN lower(regexp_extract(base, '[^.]*$')) END AS suffix,
       rows, arrived_at
FROM f
