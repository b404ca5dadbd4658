-- Events less than an hour apart, each as first received, with the distinct files that they name.
WITH once AS (
    SELECT DISTINCT ON (event_id) event_time, body
    FROM arrival_events
    WHERE received_at <= event_time + INTERVAL 24 HOUR
    ORDER BY event_id, received_at, event_time, body
),
gaps AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (ORDER BY event_time) < INTERVAL 1 HOUR, false) AS follows FROM once
),
bursts AS (
    SELECT *, count(*) FILTER (NOT follows) OVER (ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
),
files AS (
    SELECT burst, unnest(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.Records[*].s3.object.key')) AS file FROM bursts
)
SELECT min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS events,
       (SELECT count(DISTINCT file) FROM files WHERE files.burst = bursts.burst) AS files
FROM bursts
GROUP BY burst
