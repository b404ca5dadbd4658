-- Each batter's balls (wides excluded) numbered in order, with the running score.
WITH b AS (
    SELECT *, CASE WHEN extra_type IN ('', 'NA') THEN NULL ELSE extra_type END AS ex FROM deliveries
    WHERE match_id IN (SELECT match_id FROM matches)
),
balls AS (
    SELECT match_id, innings, batter, over_no, ball_no, batter_runs,
           row_number() OVER (PARTITION BY match_id, innings, batter ORDER BY over_no, ball_no) AS idx
    FROM b WHERE ex IS NULL OR ex <> 'wides'
)
SELECT match_id, innings, batter, CAST(idx AS INTEGER) AS ball_index, over_no, ball_no, batter_runs,
       CAST(sum(batter_runs) OVER (PARTITION BY match_id, innings, batter ORDER BY idx
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_runs
FROM balls
