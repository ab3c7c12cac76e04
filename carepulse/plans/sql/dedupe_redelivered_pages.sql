-- Every fetch once (re-delivered copies are identical rows).
SELECT DISTINCT fetch_id, feed, batch_date, page_cursor, fetched_at, http_status, payload
FROM feed_pages
