-- Balls, runs conceded, wickets and economy of every bowler and season.
WITH f AS (
    SELECT CAST(year(m.match_date) AS INTEGER) AS season_year, d.bowler AS player,
           count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS balls,
           CAST(sum(batter_runs) + coalesce(sum(extra_runs) FILTER (extra_type IN ('wides', 'noballs')), 0) AS BIGINT) AS runs_conceded,
           count(*) FILTER (dismissal_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS wickets
    FROM deliveries d JOIN matches m ON m.match_id = d.match_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN balls > 0 THEN floor((runs_conceded * 1200 + balls) / (2 * balls)) / 100.0::DOUBLE END AS economy FROM f
