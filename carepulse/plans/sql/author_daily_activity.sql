-- Tweets and empty texts per batch day and lower-cased author.
SELECT batch_date,
       lower(ids) AS author,
       count(*) AS tweets,
       count(*) FILTER (WHERE contents IS NULL
                        OR trim(contents, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS empty_texts
FROM tweet_rows
WHERE ids IS NOT NULL
GROUP BY 1, 2
