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
)
SELECT sale_id, sale_time, amount, item_id, country_id FROM rs
