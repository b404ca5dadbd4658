-- Team names of match rows with no short code.
WITH n AS (
    SELECT DISTINCT match_id, team_name FROM (
        SELECT match_id, team1 AS team_name FROM matches UNION ALL SELECT match_id, team2 FROM matches
    )
)
SELECT team_name, CAST(count(*) AS BIGINT) AS matches
FROM n WHERE team_name NOT IN (SELECT team_name FROM teams)
GROUP BY team_name
