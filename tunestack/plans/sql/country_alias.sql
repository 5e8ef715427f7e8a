WITH all_items AS (SELECT unnest(items) AS it FROM feed_events)
SELECT DISTINCT it.country AS country,
  CASE it.country WHEN 'United Kingdom' THEN 'United Kingdom of Great Britain and Northern Ireland'
  WHEN 'United States' THEN 'United States of America' ELSE it.country END AS alias
FROM all_items WHERE it.country IS NOT NULL
