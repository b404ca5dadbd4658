-- Ball positions held by more than one row.
SELECT match_id, innings, over_no, ball_no, CAST(count(*) AS BIGINT) AS copies
FROM deliveries GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
