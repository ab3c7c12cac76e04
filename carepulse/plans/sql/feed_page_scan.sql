-- Distinct tweet fetches of 2024-04-01 to 2024-04-15, any status.
SELECT DISTINCT fetch_id, feed, batch_date, fetched_at, payload
FROM feed_pages
WHERE feed = 'tweets' AND batch_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-15'
