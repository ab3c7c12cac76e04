-- Shared links per day and host, and distinct pages, from current usable url pages.
WITH d AS (SELECT DISTINCT * FROM feed_pages),
c AS (
  SELECT *, row_number() OVER (PARTITION BY page_cursor ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS current
  FROM d
),
u AS (
  SELECT * FROM c
  WHERE current AND feed = 'urls' AND http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.urls') = 'ARRAY'
),
r AS (SELECT batch_date, unnest(json_extract(payload, '$.urls[*]')) AS rec FROM u),
l AS (
  SELECT batch_date, json_extract_string(rec, '$.resolved_url') AS ru
  FROM r WHERE json_type(rec, '$.resolved_url') = 'VARCHAR'
)
SELECT batch_date,
       lower(regexp_extract(ru, '^https?://([^/?#:]*)', 1)) AS host,
       count(*) AS links,
       count(DISTINCT regexp_extract(ru, '^([^?#]*)', 1)) AS pages
FROM l
WHERE starts_with(ru, 'http://') OR starts_with(ru, 'https://')
GROUP BY 1, 2
