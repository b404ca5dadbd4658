-- Dismissals per season year and kind.
SELECT CAST(year(m.match_date) AS INTEGER) AS season_year, d.dismissal_kind,
       CAST(count(*) AS BIGINT) AS dismissals
FROM deliveries d JOIN matches m ON m.match_id = d.match_id
WHERE d.dismissal_kind IS NOT NULL
GROUP BY 1, 2
