-- Runs and balls of each batting pair for each wicket of an innings.
WITH b AS (SELECT DISTINCT ON (match_id, innings, over_no, ball_no) * FROM deliveries),
w AS (
    SELECT *, CAST(1 + count(player_out) OVER (PARTITION BY match_id, innings ORDER BY over_no, ball_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS wicket
    FROM b
)
SELECT w.match_id, innings, wicket, least(batter, non_striker) AS player1, greatest(batter, non_striker) AS player2,
       CAST(year(match_date) AS INTEGER) AS season_year, CAST(sum(total_runs) AS BIGINT) AS runs,
       count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'penalty')) AS balls
FROM w JOIN matches m ON m.match_id = w.match_id
GROUP BY ALL
