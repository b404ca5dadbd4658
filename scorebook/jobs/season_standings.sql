-- League table of every season.
WITH b AS (
    SELECT DISTINCT ON (match_id, innings, over_no, ball_no) *, regexp_replace(trim(batting_team), ' +', ' ', 'g') AS side
    FROM deliveries
),
i AS (
    SELECT match_id, innings, side, sum(total_runs) AS runs,
           CASE WHEN count(player_out) >= 10 THEN 120
                ELSE count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) END AS balls
    FROM b GROUP BY ALL
),
m AS (
    SELECT match_id, CAST(year(match_date) AS INTEGER) AS season_year, regexp_replace(trim(team1), ' +', ' ', 'g') AS t1,
           regexp_replace(trim(team2), ' +', ' ', 'g') AS t2, regexp_replace(trim(winning_team), ' +', ' ', 'g') AS winner
    FROM matches
),
s AS (SELECT season_year, match_id, winner, t1 AS team, t2 AS other FROM m UNION ALL SELECT season_year, match_id, winner, t2, t1 FROM m),
p AS (
    SELECT season_year, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
           count(*) FILTER (winner <> team) AS lost, count(*) FILTER (winner IS NULL) AS no_result
    FROM s GROUP BY ALL
),
r AS (
    SELECT season_year, team,
           sum(runs) FILTER (side = team) * 6.0::DOUBLE / nullif(sum(balls) FILTER (side = team), 0)
           - sum(runs) FILTER (side = other) * 6.0::DOUBLE / nullif(sum(balls) FILTER (side = other), 0) AS net_run_rate
    FROM s JOIN i ON i.match_id = s.match_id WHERE winner IS NOT NULL GROUP BY ALL
)
SELECT p.season_year,
       CAST(row_number() OVER (PARTITION BY p.season_year ORDER BY 2 * won + no_result DESC, net_run_rate DESC NULLS LAST, p.team) AS INTEGER) AS pos,
       p.team, played, won, lost, no_result, 2 * won + no_result AS points, net_run_rate
FROM p LEFT JOIN r ON r.season_year = p.season_year AND r.team = p.team
