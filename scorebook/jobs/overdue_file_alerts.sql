-- Announced files with their arrival within 24 hours, those that never came, and files that came unannounced.
WITH p AS (
    SELECT event_time, received_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.Records') END AS recs
    FROM arrival_events WHERE received_at <= event_time + INTERVAL 24 HOURS
),
named AS (
    SELECT event_time, json_extract_string(recs, '$[' || i || '].s3.object.key') AS file_key
    FROM (SELECT *, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i FROM p WHERE json_type(recs) = 'ARRAY')
),
announced AS (SELECT DISTINCT event_time, file_key FROM named WHERE file_key NOT LIKE '%/'),
arrived AS (SELECT DISTINCT arrived_at, source_file FROM sales_feed)
SELECT coalesce(file_key, source_file) AS file_key, event_time, arrived_at,
       CASE WHEN arrived_at IS NULL THEN 'missing' WHEN event_time IS NULL THEN 'unannounced' ELSE 'arrived' END AS status
FROM announced FULL JOIN arrived
  ON file_key = source_file AND arrived_at BETWEEN event_time - INTERVAL 24 HOURS AND event_time + INTERVAL 24 HOURS
