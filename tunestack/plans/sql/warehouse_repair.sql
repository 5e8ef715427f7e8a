WITH artist AS (SELECT artist_id, min(artist_id) OVER (PARTITION BY artist_name) AS kept FROM wh_artist),
genre AS (SELECT genre_id, min(genre_id) OVER (PARTITION BY genre) AS kept FROM wh_genre),
country AS (SELECT country_id, min(country_id) OVER (PARTITION BY country) AS kept FROM wh_country),
item AS (
  SELECT i.item_id, min(i.item_id) OVER (PARTITION BY i.item_name, a.kept, i.item_type_id) AS kept
  FROM wh_item i JOIN artist a USING (artist_id)
),
links AS (
  SELECT DISTINCT i.kept AS item_id, g.kept AS genre_id
  FROM wh_item_genre JOIN item i USING (item_id) JOIN genre g USING (genre_id)
),
sales AS (
  SELECT DISTINCT s.sale_time, s.amount, i.kept AS item_id, c.kept AS country_id
  FROM wh_sale_event s JOIN item i USING (item_id) JOIN country c USING (country_id)
),
sold AS (SELECT item_id, count(*) AS sales, CAST(sum(amount) AS BIGINT) AS revenue_cents FROM sales GROUP BY item_id),
linked AS (SELECT item_id, count(*) AS genres FROM links GROUP BY item_id)
SELECT m.item_id, m.merged, coalesce(sales, 0) AS sales, coalesce(revenue_cents, 0) AS revenue_cents,
       coalesce(genres, 0) AS genres
FROM (SELECT kept AS item_id, count(*) - 1 AS merged FROM item GROUP BY kept) m
LEFT JOIN sold USING (item_id) LEFT JOIN linked USING (item_id)
