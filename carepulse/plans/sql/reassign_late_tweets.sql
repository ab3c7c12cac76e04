-- Flat tweets by UTC posting day, with the lag to their file day.
WITH t AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(tweet_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
        THEN try_strptime(tweet_date, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_full_match(tweet_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(tweet_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(tweet_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+00:00')
        THEN try_strptime(left(tweet_date, 23), '%Y-%m-%dT%H:%M:%S.%g')
      WHEN regexp_full_match(tweet_date, '[0-9]{1,15}')
        THEN make_timestamp(CAST(tweet_date AS BIGINT) * 1000)
    END AS ts
  FROM tweet_rows
)
SELECT CAST(ts AS DATE) AS event_day, batch_date,
       CAST(date_diff('day', CAST(ts AS DATE), batch_date) AS INTEGER) AS lag_days,
       ids, contents
FROM t
WHERE ts IS NOT NULL
