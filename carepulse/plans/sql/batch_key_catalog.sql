-- Window texts and file names of every batch day.
WITH d AS (SELECT DISTINCT batch_date FROM feed_pages),
t AS (
  SELECT batch_date,
         strftime(batch_date, '%Y-%m-%d') || 'T00:00:00' AS start_text,
         strftime(batch_date, '%Y-%m-%d') || 'T23:59:59' AS end_text
  FROM d
)
SELECT batch_date, start_text, end_text,
       sha256(start_text || '_' || end_text) || '.csv' AS tweets_file,
       sha256(start_text || '_' || end_text) || '_influencers.csv' AS influencers_file,
       sha256(start_text || '_' || end_text) || '_urls.csv' AS urls_file,
       sha256(start_text || '_' || end_text || '_influencers') || '.csv' AS strict_influencers_file,
       sha256(start_text || '_' || end_text || '_urls') || '.csv' AS strict_urls_file
FROM t
