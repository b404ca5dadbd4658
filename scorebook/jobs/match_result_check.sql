-- Recorded winner and margin of each match against the runs and wickets of its balls.
WITH b AS (SELECT DISTINCT ON (match_id, innings, over_no, ball_no) * FROM deliveries),
t AS (
    SELECT m.match_id, any_value(winning_team) AS winning_team, any_value(won_by) AS won_by, any_value(margin) AS margin,
           CAST(sum(total_runs) FILTER (batting_team = team1) AS BIGINT) AS team1_runs,
           CAST(sum(total_runs) FILTER (batting_team = team2) AS BIGINT) AS team2_runs,
           count(player_out) FILTER (batting_team = winning_team) AS outs,
           any_value(CASE winning_team WHEN team1 THEN 1 WHEN team2 THEN 2 END) AS side
    FROM matches m LEFT JOIN b ON b.match_id = m.match_id
    GROUP BY 1
),
l AS (SELECT *, CASE side WHEN 1 THEN team1_runs - team2_runs WHEN 2 THEN team2_runs - team1_runs END AS lead FROM t),
f AS (
    SELECT *, CASE WHEN lead IS NULL THEN NULL WHEN won_by = 'Runs' THEN lead WHEN won_by = 'Wickets' THEN 10 - outs END AS feed_margin
    FROM l
)
SELECT match_id, winning_team, won_by, margin, team1_runs, team2_runs, feed_margin,
       CASE WHEN winning_team IS NULL THEN 'no_result'
            WHEN team1_runs IS NULL OR team2_runs IS NULL THEN 'no_balls'
            WHEN side IS NULL OR lead < 0 OR (lead = 0 AND won_by <> 'SuperOver') THEN 'wrong_winner'
            WHEN feed_margin IS DISTINCT FROM margin THEN 'wrong_margin'
            ELSE 'confirmed' END AS status
FROM f
