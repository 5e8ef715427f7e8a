WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rep AS (SELECT CAST(max(sale_time) AS DATE) AS d FROM sales),
ds AS (
  SELECT s.* FROM sales s, rep WHERE s.sale_time >= rep.d AND s.sale_time < rep.d + 1
)
SELECT count(DISTINCT sale_id) AS items_sold,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100 AS income
FROM ds
