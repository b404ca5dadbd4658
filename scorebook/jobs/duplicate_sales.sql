-- Sale ids seen in more than one feed row.
SELECT trn_ref_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT trn_amount) AS BIGINT) AS amounts
FROM sales_feed WHERE trn_ref_id IS NOT NULL GROUP BY trn_ref_id HAVING count(*) > 1
