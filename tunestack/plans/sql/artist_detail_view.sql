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
det AS (
  SELECT rs.sale_id, rs.sale_time, rs.amount, rs.item_id, rs.country_id, c.country, i.item_name,
         i.item_type_id AS item_type, i.item_image, ar.artist_name AS artist, g.genre
  FROM rs
  JOIN wh_item i ON i.item_id = rs.item_id
  JOIN wh_artist ar ON ar.artist_id = i.artist_id
  JOIN wh_country c ON c.country_id = rs.country_id
  JOIN links l ON l.item_id = rs.item_id
  JOIN wh_genre g ON g.genre_id = l.genre_id
)
SELECT * FROM det
