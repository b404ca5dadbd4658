-- Rows where the dismissed player is not the striker.
SELECT match_id, innings, over_no, ball_no, batter, non_striker, player_out, dismissal_kind
FROM deliveries WHERE player_out IS NOT NULL AND player_out <> batter
