WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
)
SELECT min(sale_id) AS first_sale_id, sale_time, amount, item_id, country_id,
       count(*) AS copies
FROM sales GROUP BY sale_time, amount, item_id, country_id HAVING count(*) >= 2
