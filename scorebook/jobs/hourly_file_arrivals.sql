-- Distinct notifications and their file records per UTC hour of event time.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM arrival_events),
n AS (
    SELECT event_id, date_trunc('hour', timezone('UTC', event_time)) AS ws,
           CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
                THEN json_array_length(json_extract(body, '$.Records')) ELSE 0 END AS nrec
    FROM e
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(nrec) AS BIGINT) AS records
FROM n GROUP BY ws
