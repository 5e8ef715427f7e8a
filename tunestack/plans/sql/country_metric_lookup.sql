WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rng AS (
  SELECT CAST(min(sale_time) AS DATE) AS lo, CAST(max(sale_time) AS DATE) + 1 AS hi FROM sales
),
rs AS (
  SELECT s.* FROM sales s, rng WHERE s.sale_time >= rng.lo AND s.sale_time <= rng.hi
),
links AS (SELECT DISTINCT item_id, genre_id FROM wh_item_genre),
cgv AS (
  SELECT c.country, g.genre
  FROM rs
  JOIN wh_country c ON c.country_id = rs.country_id
  JOIN links l ON l.item_id = rs.item_id
  JOIN wh_genre g ON g.genre_id = l.genre_id
),
pairs AS (SELECT country, genre, count(*) AS popularity FROM cgv GROUP BY 1, 2),
totals AS (SELECT country, sum(popularity) AS total FROM pairs GROUP BY 1),
share AS (
  SELECT p.genre, p.country, CAST(p.popularity AS BIGINT) AS popularity,
         CAST(t.total AS BIGINT) AS total,
         CAST((20000 * p.popularity + t.total) // (2 * t.total) AS DOUBLE) / 100 AS percentage
  FROM pairs p JOIN totals t ON t.country = p.country
),
top1 AS (SELECT genre FROM cgv GROUP BY 1 ORDER BY count(*) DESC, genre LIMIT 1),
m AS (SELECT CASE country WHEN 'United Kingdom' THEN 'United Kingdom of Great Britain and Northern Ireland'
  WHEN 'United States' THEN 'United States of America' ELSE country END AS name, percentage
  FROM share WHERE genre IN (SELECT genre FROM top1))
SELECT CAST(k.country_code AS INTEGER) AS country_code, k.name, m.percentage AS metric
FROM country_codes k LEFT JOIN m ON m.name = k.name
