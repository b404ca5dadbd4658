-- Each arrived file once, from its earliest received notification.
WITH p AS (
    SELECT event_id, event_time, received_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.Records') END AS recs
    FROM arrival_events
),
ok AS (SELECT * FROM p WHERE recs IS NOT NULL AND json_type(recs) = 'ARRAY'),
r AS (
    SELECT event_id, event_time, received_at, CAST(i AS INTEGER) AS record_no,
           json_extract_string(recs, '$[' || i || '].s3.bucket.name') AS bucket,
           json_extract_string(recs, '$[' || i || '].s3.object.key') AS file_key
    FROM (SELECT *, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i FROM ok)
)
SELECT bucket, file_key, received_at AS first_received_at, event_id AS first_event_id, event_time AS first_event_time
FROM r
QUALIFY row_number() OVER (PARTITION BY bucket, file_key ORDER BY received_at, event_id) = 1
