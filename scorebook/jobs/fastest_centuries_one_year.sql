-- Fastest centuries of matches played in 2008.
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
FROM i JOIN matches m ON m.match_id = i.match_id AND year(m.match_date) = 2008

),
balls AS (
    SELECT b.match_id, b.innings, b.batter, b.batter_runs,
           row_number() OVER (PARTITION BY b.match_id, b.innings, b.batter ORDER BY b.over_no, b.ball_no) AS idx
    FROM b WHERE (ex IS NULL OR ex <> 'wides')
      AND b.match_id IN (SELECT match_id FROM matches WHERE year(match_date) = 2008)
),
run AS (
    SELECT *, sum(batter_runs) OVER (PARTITION BY match_id, innings, batter ORDER BY idx
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rr
    FROM balls
),
hit AS (
    SELECT match_id, innings, batter, min(idx) AS balls_to FROM run WHERE rr >= 100
    GROUP BY match_id, innings, batter
),
j AS (
    SELECT sc.*, hit.balls_to, coalesce(t.team_code, sc.opponent) AS against
    FROM hit JOIN sc ON sc.match_id = hit.match_id AND sc.innings = hit.innings AND sc.batter = hit.batter
    LEFT JOIN teams t ON t.team_name = sc.opponent
)
SELECT season_year,
       CAST(row_number() OVER (PARTITION BY season_year ORDER BY balls_to, match_date, match_id, innings, batter) AS INTEGER) AS pos,
       batter AS player, runs, CAST(balls_to AS INTEGER) AS balls_to_100, fours, sixes, against, venue,
       strftime(match_date, '%d-%b-%y') AS match_date
FROM j
