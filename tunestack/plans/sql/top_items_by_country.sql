WITH sold AS (
  SELECT DISTINCT ar.artist_name, s.amount, c.country, s.sale_time, i.item_name
  FROM wh_sale_event s
  JOIN wh_item i USING (item_id) JOIN wh_artist ar USING (artist_id) JOIN wh_country c USING (country_id)
  WHERE s.item_id IN (SELECT item_id FROM wh_item_genre)
),
named AS (
  SELECT CASE country
           WHEN 'United Kingdom' THEN 'United Kingdom of Great Britain and Northern Ireland'
           WHEN 'United States' THEN 'United States of America'
           ELSE country END AS country, item_name
  FROM sold
),
counted AS (SELECT country, item_name, count(*) AS sales FROM named GROUP BY ALL),
ranked AS (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY sales DESC, item_name) AS INTEGER) AS rank,
         item_name, sales
  FROM counted
)
SELECT * FROM ranked WHERE rank <= 5
