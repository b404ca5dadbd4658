-- Ball rows of known matches with their match attributes.
SELECT d.*, m.match_date, m.season, m.venue, m.team1, m.team2,
       CAST(year(m.match_date) AS INTEGER) AS season_year
FROM deliveries d JOIN matches m ON m.match_id = d.match_id
