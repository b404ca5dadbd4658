-- Deliveries and runs per season label, over the named ball and match views.
SELECT m.season, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(d.total_runs) AS BIGINT) AS runs
FROM deliveries d JOIN matches m ON d.match_id = m.match_id
GROUP BY m.season
