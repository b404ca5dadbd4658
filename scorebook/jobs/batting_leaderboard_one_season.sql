-- Season batting table for the matches labelled 2007/08.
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
FROM i JOIN matches m ON m.match_id = i.match_id AND m.season = '2007/08'

),
t AS (
    SELECT season_year, batter AS player,
           count(DISTINCT match_id) AS matches, count(*) AS innings, sum(dismissals) AS dism,
           sum(runs) AS runs, max(runs) AS high_score, sum(balls_faced) AS bf,
           count(*) FILTER (WHERE runs >= 100) AS hundreds,
           count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties,
           sum(fours) AS fours, sum(sixes) AS sixes
    FROM sc GROUP BY season_year, batter
),
r AS (
    SELECT season_year, CAST(row_number() OVER (PARTITION BY season_year ORDER BY runs DESC, player) AS INTEGER) AS pos, player,
           CAST(matches AS BIGINT) AS matches, CAST(innings AS BIGINT) AS innings,
           CAST(innings - dism AS BIGINT) AS not_outs, CAST(runs AS BIGINT) AS runs,
           CAST(high_score AS BIGINT) AS high_score,
           CASE WHEN dism = 0 THEN NULL ELSE CAST((200 * runs + dism) // (2 * dism) AS DOUBLE) / 100 END AS average,
           CAST(bf AS BIGINT) AS balls_faced,
           CASE WHEN bf = 0 THEN NULL ELSE CAST((20000 * runs + bf) // (2 * bf) AS DOUBLE) / 100 END AS strike_rate,
           CAST(hundreds AS BIGINT) AS hundreds, CAST(fifties AS BIGINT) AS fifties,
           CAST(fours AS BIGINT) AS fours, CAST(sixes AS BIGINT) AS sixes
    FROM t
)
SELECT * FROM r
