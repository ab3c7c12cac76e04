-- Status, record count and current flag of every distinct fetch.
WITH d AS (SELECT DISTINCT * FROM feed_pages),
c AS (
  SELECT *, row_number() OVER (PARTITION BY page_cursor ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS current
  FROM d
),
s AS (
  SELECT *,
    CASE
      WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
      WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'invalid_json'
      WHEN json_type(payload, '$.' || feed) IS DISTINCT FROM 'ARRAY' THEN 'no_feed_array'
      ELSE 'usable'
    END AS status
  FROM c
)
SELECT fetch_id, feed, batch_date, page_cursor, status,
       CASE WHEN status = 'usable' THEN CAST(json_array_length(payload, '$.' || feed) AS BIGINT) END AS n_records,
       current
FROM s
