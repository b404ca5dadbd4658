-- Season labels against calendar years.
SELECT season, CAST(year(match_date) AS INTEGER) AS season_year, CAST(count(*) AS BIGINT) AS matches,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM matches GROUP BY 1, 2
