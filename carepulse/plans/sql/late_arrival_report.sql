-- Tweet records of current usable pages counted by batch day and earlier posting day.
WITH d AS (SELECT DISTINCT * FROM feed_pages),
c AS (
  SELECT *, row_number() OVER (PARTITION BY page_cursor ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS current
  FROM d
),
u AS (
  SELECT * FROM c
  WHERE current AND feed = 'tweets' AND http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.tweets') = 'ARRAY'
),
r AS (SELECT batch_date, unnest(json_extract(payload, '$.tweets[*]')) AS rec FROM u),
t AS (SELECT batch_date, json_extract_string(rec, '$.timestamp') AS tx FROM r),
p AS (
  SELECT batch_date,
    CASE
      WHEN regexp_full_match(tx, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(tx, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_full_match(tx, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tx, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(tx, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+00:00') THEN try_strptime(left(tx, 23), '%Y-%m-%dT%H:%M:%S.%g')
      WHEN regexp_full_match(tx, '[0-9]{1,15}') THEN make_timestamp(CAST(tx AS BIGINT) * 1000)
    END AS ts
  FROM t
)
SELECT batch_date, CAST(ts AS DATE) AS event_date,
       CAST(date_diff('day', CAST(ts AS DATE), batch_date) AS INTEGER) AS lag_days,
       count(*) AS records
FROM p
WHERE ts IS NOT NULL AND CAST(ts AS DATE) < batch_date
GROUP BY 1, 2
