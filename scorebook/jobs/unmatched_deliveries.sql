-- Balls whose match is missing from the match table.
SELECT match_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT innings) AS BIGINT) AS innings,
       CAST(sum(total_runs) AS BIGINT) AS runs
FROM deliveries WHERE match_id NOT IN (SELECT match_id FROM matches)
GROUP BY match_id
