-- Each batter against each opponent short code.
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
),
sc AS (
    SELECT i.match_id, i.innings, i.batter, i.batting_team,
       CASE WHEN m.team1 = i.batting_team THEN m.team2 ELSE m.team1 END AS opponent,
       m.venue, m.match_date, m.season, CAST(year(m.match_date) AS INTEGER) AS season_year,
       i.runs, i.balls_faced, i.fours, i.sixes, i.dismissals
FROM i JOIN matches m ON m.match_id = i.match_id

)
SELECT sc.batter, coalesce(t.team_code, sc.opponent) AS opponent_code,
       CAST(count(*) AS BIGINT) AS innings, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(balls_faced) AS BIGINT) AS balls_faced, CAST(sum(dismissals) AS BIGINT) AS dismissals,
       CAST(max(runs) AS BIGINT) AS high_score
FROM sc LEFT JOIN teams t ON t.team_name = sc.opponent
GROUP BY 1, 2
