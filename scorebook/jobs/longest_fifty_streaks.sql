-- Longest runs of innings of 50 or more: each belongs to the last lower score before it.
WITH card AS (
WITH b AS (
    SELECT *, CASE WHEN extra_type IN ('', 'NA') THEN NULL ELSE extra_type END AS ex FROM deliveries
),
i AS (
    SELECT match_id, innings, batter,
           max(batting_team) AS batting_team,
           CAST(sum(batter_runs) AS BIGINT) AS runs,
           CAST(count(*) FILTER (WHERE ex IS NULL OR ex NOT IN ('wides', 'penalty')) AS BIGINT) AS balls_faced,
           CAST(count(*) FILTER (WHERE batter_runs = 4) AS BIGINT) AS fours,
           CAST(count(*) FILTER (WHERE batter_runs = 6) AS BIGINT) AS sixes,
           CAST(count(*) FILTER (WHERE player_out = batter) AS BIGINT) AS dismissals
    FROM b GROUP BY match_id, innings, batter
)
SELECT i.match_id, i.innings, i.batter, i.batting_team,
       CASE WHEN m.team1 = i.batting_team THEN m.team2 ELSE m.team1 END AS opponent,
       m.venue, m.match_date, m.season, CAST(year(m.match_date) AS INTEGER) AS season_year,
       i.runs, i.balls_faced, i.fours, i.sixes, i.dismissals
FROM i JOIN matches m ON m.match_id = i.match_id
),
marked AS (
    SELECT *, count(*) FILTER (WHERE runs < 50) OVER (PARTITION BY batter ORDER BY match_date, match_id, innings) AS breaks FROM card
),
streaks AS (
    SELECT batter AS player, arg_min(match_id, (match_date, match_id, innings)) AS first_match_id,
           arg_min(innings, (match_date, match_id, innings)) AS first_innings, min(match_date) AS first_date,
           max(match_date) AS last_date, count(*) AS length, CAST(sum(runs) AS BIGINT) AS runs
    FROM marked WHERE runs >= 50 GROUP BY batter, breaks
)
SELECT * FROM streaks QUALIFY length = max(length) OVER (PARTITION BY player)
