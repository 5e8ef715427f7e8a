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
sv AS (
  SELECT rs.sale_id, rs.sale_time, i.item_name, i.item_type_id AS item_type,
         ar.artist_name AS artist
  FROM rs
  JOIN wh_item i ON i.item_id = rs.item_id
  JOIN wh_artist ar ON ar.artist_id = i.artist_id
  WHERE rs.item_id IN (SELECT item_id FROM wh_item_genre)
)
SELECT CAST(sale_time AS DATE) AS day, item_name AS name, count(*) AS total
FROM sv GROUP BY 1, 2
