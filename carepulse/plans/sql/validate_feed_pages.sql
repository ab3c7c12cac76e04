-- Daily health of the raw feed per batch day and feed.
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
),
cur AS (
  SELECT batch_date, feed,
         count(*) AS pages,
         count(*) FILTER (WHERE status = 'usable') AS usable,
         count(*) FILTER (WHERE status = 'http_error') AS http_error,
         count(*) FILTER (WHERE status = 'invalid_json') AS invalid_json,
         count(*) FILTER (WHERE status = 'no_feed_array') AS no_feed_array,
         coalesce(sum(CASE WHEN status = 'usable' THEN json_array_length(payload, '$.' || feed) END), 0) AS records
  FROM s WHERE current GROUP BY 1, 2
),
red AS (
  SELECT batch_date, feed, count(*) AS redelivered
  FROM (SELECT batch_date, feed, fetch_id FROM feed_pages GROUP BY 1, 2, 3 HAVING count(*) > 1)
  GROUP BY 1, 2
),
ref AS (
  SELECT batch_date, feed, count(*) AS refetched
  FROM (SELECT batch_date, feed, page_cursor FROM feed_pages GROUP BY 1, 2, 3 HAVING count(DISTINCT fetch_id) > 1)
  GROUP BY 1, 2
),
k AS (SELECT DISTINCT batch_date, feed FROM feed_pages)
SELECT k.batch_date, k.feed,
       CAST(coalesce(pages, 0) AS BIGINT) AS pages, CAST(coalesce(usable, 0) AS BIGINT) AS usable,
       CAST(coalesce(http_error, 0) AS BIGINT) AS http_error, CAST(coalesce(invalid_json, 0) AS BIGINT) AS invalid_json,
       CAST(coalesce(no_feed_array, 0) AS BIGINT) AS no_feed_array,
       CAST(coalesce(redelivered, 0) AS BIGINT) AS redelivered, CAST(coalesce(refetched, 0) AS BIGINT) AS refetched,
       CAST(coalesce(records, 0) AS BIGINT) AS records
FROM k
LEFT JOIN cur USING (batch_date, feed)
LEFT JOIN red USING (batch_date, feed)
LEFT JOIN ref USING (batch_date, feed)
