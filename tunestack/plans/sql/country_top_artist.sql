WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rep AS (SELECT CAST(max(sale_time) AS DATE) AS d FROM sales),
ds AS (
  SELECT s.* FROM sales s, rep WHERE s.sale_time >= rep.d AND s.sale_time < rep.d + 1
)
SELECT rank, country, CAST(sales AS BIGINT) AS sales, top_artist FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, country) AS INTEGER) AS rank, *
  FROM (SELECT country, sum(n) AS sales, first(artist ORDER BY n DESC, artist) AS top_artist FROM (SELECT c.country, ar.artist_name AS artist, count(*) AS n FROM ds JOIN wh_item i ON i.item_id = ds.item_id JOIN wh_artist ar ON ar.artist_id = i.artist_id JOIN wh_country c ON c.country_id = ds.country_id GROUP BY 1, 2) GROUP BY 1)
) WHERE rank <= 10
