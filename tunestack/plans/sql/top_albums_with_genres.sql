WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rep AS (SELECT CAST(max(sale_time) AS DATE) AS d FROM sales),
ds AS (
  SELECT s.* FROM sales s, rep WHERE s.sale_time >= rep.d AND s.sale_time < rep.d + 1
),
links AS (SELECT DISTINCT item_id, genre_id FROM wh_item_genre)
SELECT rank, item_name, CAST(sales AS BIGINT) AS sales, genres FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, item_name) AS INTEGER) AS rank, *
  FROM (SELECT item_name, max(n) AS sales, list_sort(list_distinct(list(genre)))[1:3] AS genres FROM (SELECT i.item_name, g.genre, count(*) AS n FROM ds JOIN wh_item i ON i.item_id = ds.item_id AND i.item_type_id = 1 JOIN links l ON l.item_id = ds.item_id JOIN wh_genre g ON g.genre_id = l.genre_id GROUP BY 1, 2) GROUP BY 1)
) WHERE rank <= 5
