-- Spellings of teams and venues with their group's main spelling, by comparing all pairs.
WITH RECURSIVE held AS (
    SELECT DISTINCT match_id, 'team' AS kind, unnest([team1, team2]) AS spelling FROM matches
    UNION ALL SELECT match_id, 'venue', venue FROM matches
),
s AS (
    SELECT kind, spelling, count(*) AS matches, trim(regexp_replace(lower(spelling), '\s+', ' ', 'g')) AS plain
    FROM held WHERE spelling IS NOT NULL GROUP BY kind, spelling
),
names AS (SELECT DISTINCT kind, plain FROM s),
links AS (
    SELECT a.kind, a.plain AS a, b.plain AS b FROM names a JOIN names b
    ON a.kind = b.kind AND (levenshtein(a.plain, b.plain) <= 2
        OR (starts_with(a.plain, b.plain || ',') AND length(a.plain) > length(b.plain) + 1)
        OR (starts_with(b.plain, a.plain || ',') AND length(b.plain) > length(a.plain) + 1))
),
reached AS (
    SELECT kind, plain, plain AS other FROM names
    UNION
    SELECT r.kind, r.plain, l.b FROM reached r JOIN links l ON l.kind = r.kind AND l.a = r.other
),
named AS (SELECT kind, plain, min(other) AS leader FROM reached GROUP BY kind, plain)
SELECT kind, spelling, matches,
       first_value(spelling) OVER (PARTITION BY kind, leader ORDER BY matches DESC, spelling) AS main_spelling
FROM s JOIN named USING (kind, plain)
