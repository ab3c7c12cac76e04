-- Rows listing each stakeholder category per day (a category counts once per row).
WITH cats AS (
  SELECT batch_date,
         list_distinct(list_filter(
           list_transform(string_split(stakeholder_categories, ' , '),
                          lambda x: trim(x, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
           lambda x: x <> '')) AS cs
  FROM tweet_rows
  WHERE stakeholder_categories IS NOT NULL
)
SELECT batch_date, category, count(*) AS tweets
FROM cats, unnest(cats.cs) AS t(category)
GROUP BY 1, 2
