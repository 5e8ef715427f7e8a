WITH sales AS (
  SELECT CAST(timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS DATE) AS day, item_id FROM wh_sale_event
),
lim AS (SELECT max(day) + 1 AS as_of FROM sales),
named AS (
  SELECT 'artist' AS kind, ar.artist_name AS name, s.day
  FROM sales s JOIN wh_item i USING (item_id) JOIN wh_artist ar USING (artist_id)
  UNION ALL
  SELECT 'genre', g.genre, s.day
  FROM sales s JOIN (SELECT DISTINCT item_id, genre_id FROM wh_item_genre) l USING (item_id)
  JOIN wh_genre g USING (genre_id)
),
daily AS (SELECT kind, name, day, count(*) AS sales FROM named GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, day ORDER BY sales DESC, name) AS place FROM daily
),
totals AS (
  SELECT kind, name,
         CAST(coalesce(sum(sales) FILTER (day >= as_of - 28), 0) AS BIGINT) AS recent_sales,
         CAST(coalesce(sum(sales) FILTER (day >= as_of - 56 AND day < as_of - 28), 0) AS BIGINT) AS earlier_sales,
         min(day) FILTER (place <= 5) AS first_top_day
  FROM ranked, lim GROUP BY kind, name
)
SELECT kind, name, recent_sales, earlier_sales,
       CASE WHEN earlier_sales > 0 THEN recent_sales / earlier_sales END AS growth, first_top_day
FROM totals WHERE recent_sales + earlier_sales > 0
