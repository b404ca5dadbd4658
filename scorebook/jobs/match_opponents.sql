-- Per innings: batting side, opponent and the opponent's short code.
WITH s AS (
    SELECT DISTINCT d.match_id, d.innings, d.batting_team, m.team1, m.team2
    FROM deliveries d JOIN matches m ON m.match_id = d.match_id
),
o AS (
    SELECT match_id, innings, batting_team,
           CASE WHEN team1 = batting_team THEN team2 ELSE team1 END AS opponent
    FROM s
)
SELECT o.match_id, o.innings, o.batting_team, o.opponent, coalesce(t.team_code, o.opponent) AS opponent_code
FROM o LEFT JOIN teams t ON t.team_name = o.opponent
