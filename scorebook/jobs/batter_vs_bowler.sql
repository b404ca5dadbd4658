-- Every batter against every bowler.
WITH b AS (
    SELECT d.*, CASE WHEN extra_type IN ('', 'NA') THEN NULL ELSE extra_type END AS ex
    FROM deliveries d WHERE match_id IN (SELECT match_id FROM matches)
)
SELECT batter, bowler,
       CAST(count(*) FILTER (WHERE ex IS NULL OR ex NOT IN ('wides', 'penalty')) AS BIGINT) AS balls,
       CAST(sum(batter_runs) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE batter_runs = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE batter_runs = 6) AS BIGINT) AS sixes,
       CAST(count(*) FILTER (WHERE player_out = batter AND dismissal_kind IN
            ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS BIGINT) AS dismissals
FROM b GROUP BY batter, bowler
