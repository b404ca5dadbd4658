-- Files named by notifications against files present in the feed.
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
),
ev AS (SELECT file_key, CAST(count(DISTINCT event_id) AS BIGINT) AS events FROM r WHERE file_key IS NOT NULL GROUP BY 1),
fd AS (SELECT source_file AS file_key, CAST(count(*) AS BIGINT) AS feed_rows FROM sales_feed GROUP BY 1)
SELECT coalesce(ev.file_key, fd.file_key) AS file_key,
       CAST(coalesce(ev.events, 0) AS BIGINT) AS events, CAST(coalesce(fd.feed_rows, 0) AS BIGINT) AS feed_rows,
       CASE WHEN ev.file_key IS NOT NULL AND fd.file_key IS NOT NULL THEN 'both'
            WHEN ev.file_key IS NOT NULL THEN 'event_only' ELSE 'feed_only' END AS status
FROM ev FULL OUTER JOIN fd ON ev.file_key = fd.file_key
