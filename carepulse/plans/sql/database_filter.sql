-- Tweet records of the current usable pages of 2024-04-10 from the four default topic databases.
WITH d AS (SELECT DISTINCT * FROM feed_pages),
c AS (
  SELECT *, row_number() OVER (PARTITION BY page_cursor ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS current
  FROM d
),
u AS (
  SELECT * FROM c
  WHERE current AND feed = 'tweets' AND batch_date = DATE '2024-04-10' AND http_status = 200 AND payload IS NOT NULL
    AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.tweets') = 'ARRAY'
),
r AS (
  SELECT fetch_id, CAST(generate_subscripts(json_extract(payload, '$.tweets[*]'), 1) - 1 AS INTEGER) AS pos,
         unnest(json_extract(payload, '$.tweets[*]')) AS rec
  FROM u
)
SELECT fetch_id, pos, json_extract_string(rec, '$.database') AS database FROM r
WHERE json_type(rec, '$.database') = 'VARCHAR'
  AND json_extract_string(rec, '$.database') IN ('hc-0107', 'hc-0212', 'hc-0318', 'hc-0420')
