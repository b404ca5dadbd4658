-- Batting and bowling per player and season year.
WITH j AS (
    SELECT d.*, CASE WHEN extra_type IN ('', 'NA') THEN NULL ELSE extra_type END AS ex,
           CAST(year(m.match_date) AS INTEGER) AS season_year
    FROM deliveries d JOIN matches m ON m.match_id = d.match_id
),
u AS (
    SELECT batter AS player, season_year, match_id, batter_runs AS runs,
           CASE WHEN ex IS NULL OR ex NOT IN ('wides', 'penalty') THEN 1 ELSE 0 END AS balls_faced,
           CASE WHEN batter_runs = 4 THEN 1 ELSE 0 END AS fours,
           CASE WHEN batter_runs = 6 THEN 1 ELSE 0 END AS sixes,
           0 AS wickets
    FROM j
    UNION ALL
    SELECT bowler, season_year, match_id, 0, 0, 0, 0,
           CASE WHEN dismissal_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
                THEN 1 ELSE 0 END
    FROM j
)
SELECT player, season_year, CAST(count(DISTINCT match_id) AS BIGINT) AS matches,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls_faced) AS BIGINT) AS balls_faced,
       CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes,
       CAST(sum(wickets) AS BIGINT) AS wickets
FROM u GROUP BY player, season_year
