-- Per batting side and season year: matches, runs with extras, boundaries, wickets lost.
SELECT d.batting_team, CAST(year(m.match_date) AS INTEGER) AS season_year,
       CAST(count(DISTINCT d.match_id) AS BIGINT) AS matches,
       CAST(sum(d.total_runs) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE d.batter_runs = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE d.batter_runs = 6) AS BIGINT) AS sixes,
       CAST(count(*) FILTER (WHERE d.player_out IS NOT NULL) AS BIGINT) AS wickets_lost
FROM deliveries d JOIN matches m ON m.match_id = d.match_id
GROUP BY 1, 2
