WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rep AS (SELECT CAST(max(sale_time) AS DATE) AS d FROM sales),
ds AS (
  SELECT s.* FROM sales s, rep WHERE s.sale_time >= rep.d AND s.sale_time < rep.d + 1
)
SELECT rank, artist, CAST(sales AS BIGINT) AS sales FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, artist) AS INTEGER) AS rank, *
  FROM (SELECT ar.artist_name AS artist, count(*) AS sales, sum(ds.amount) AS cents FROM ds JOIN wh_item i ON i.item_id = ds.item_id JOIN wh_artist ar ON ar.artist_id = i.artist_id GROUP BY 1)
) WHERE rank <= 5
