SELECT 'country' AS table_name, 'not_null:country_id' AS rule, count(*) FILTER (WHERE country_id IS NULL) AS violations FROM wh_country
UNION ALL
SELECT 'country' AS table_name, 'not_null:country' AS rule, count(*) FILTER (WHERE country IS NULL) AS violations FROM wh_country
UNION ALL
SELECT 'country', 'primary_key:country_id', count(*) FILTER (WHERE country_id IS NULL OR country_id IN (SELECT country_id FROM wh_country GROUP BY 1 HAVING count(*) > 1)) FROM wh_country
UNION ALL
SELECT 'country', 'unique:country', count(*) FILTER (WHERE country IN (SELECT country FROM wh_country WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM wh_country
UNION ALL
SELECT 'genre' AS table_name, 'not_null:genre_id' AS rule, count(*) FILTER (WHERE genre_id IS NULL) AS violations FROM wh_genre
UNION ALL
SELECT 'genre' AS table_name, 'not_null:genre' AS rule, count(*) FILTER (WHERE genre IS NULL) AS violations FROM wh_genre
UNION ALL
SELECT 'genre', 'primary_key:genre_id', count(*) FILTER (WHERE genre_id IS NULL OR genre_id IN (SELECT genre_id FROM wh_genre GROUP BY 1 HAVING count(*) > 1)) FROM wh_genre
UNION ALL
SELECT 'genre', 'unique:genre', count(*) FILTER (WHERE genre IN (SELECT genre FROM wh_genre WHERE genre IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM wh_genre
UNION ALL
SELECT 'artist' AS table_name, 'not_null:artist_id' AS rule, count(*) FILTER (WHERE artist_id IS NULL) AS violations FROM wh_artist
UNION ALL
SELECT 'artist' AS table_name, 'not_null:artist_name' AS rule, count(*) FILTER (WHERE artist_name IS NULL) AS violations FROM wh_artist
UNION ALL
SELECT 'artist', 'primary_key:artist_id', count(*) FILTER (WHERE artist_id IS NULL OR artist_id IN (SELECT artist_id FROM wh_artist GROUP BY 1 HAVING count(*) > 1)) FROM wh_artist
UNION ALL
SELECT 'artist', 'unique:artist_name', count(*) FILTER (WHERE artist_name IN (SELECT artist_name FROM wh_artist WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM wh_artist
UNION ALL
SELECT 'item' AS table_name, 'not_null:item_id' AS rule, count(*) FILTER (WHERE item_id IS NULL) AS violations FROM wh_item
UNION ALL
SELECT 'item' AS table_name, 'not_null:item_type_id' AS rule, count(*) FILTER (WHERE item_type_id IS NULL) AS violations FROM wh_item
UNION ALL
SELECT 'item' AS table_name, 'not_null:item_name' AS rule, count(*) FILTER (WHERE item_name IS NULL) AS violations FROM wh_item
UNION ALL
SELECT 'item' AS table_name, 'not_null:artist_id' AS rule, count(*) FILTER (WHERE artist_id IS NULL) AS violations FROM wh_item
UNION ALL
SELECT 'item' AS table_name, 'not_null:item_image' AS rule, count(*) FILTER (WHERE item_image IS NULL) AS violations FROM wh_item
UNION ALL
SELECT 'item', 'primary_key:item_id', count(*) FILTER (WHERE item_id IS NULL OR item_id IN (SELECT item_id FROM wh_item GROUP BY 1 HAVING count(*) > 1)) FROM wh_item
UNION ALL
SELECT 'item_genre' AS table_name, 'not_null:item_genre_id' AS rule, count(*) FILTER (WHERE item_genre_id IS NULL) AS violations FROM wh_item_genre
UNION ALL
SELECT 'item_genre' AS table_name, 'not_null:item_id' AS rule, count(*) FILTER (WHERE item_id IS NULL) AS violations FROM wh_item_genre
UNION ALL
SELECT 'item_genre' AS table_name, 'not_null:genre_id' AS rule, count(*) FILTER (WHERE genre_id IS NULL) AS violations FROM wh_item_genre
UNION ALL
SELECT 'item_genre', 'primary_key:item_genre_id', count(*) FILTER (WHERE item_genre_id IS NULL OR item_genre_id IN (SELECT item_genre_id FROM wh_item_genre GROUP BY 1 HAVING count(*) > 1)) FROM wh_item_genre
UNION ALL
SELECT 'sale_event' AS table_name, 'not_null:sale_id' AS rule, count(*) FILTER (WHERE sale_id IS NULL) AS violations FROM wh_sale_event
UNION ALL
SELECT 'sale_event' AS table_name, 'not_null:sale_time' AS rule, count(*) FILTER (WHERE sale_time IS NULL) AS violations FROM wh_sale_event
UNION ALL
SELECT 'sale_event' AS table_name, 'not_null:amount' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM wh_sale_event
UNION ALL
SELECT 'sale_event' AS table_name, 'not_null:item_id' AS rule, count(*) FILTER (WHERE item_id IS NULL) AS violations FROM wh_sale_event
UNION ALL
SELECT 'sale_event' AS table_name, 'not_null:country_id' AS rule, count(*) FILTER (WHERE country_id IS NULL) AS violations FROM wh_sale_event
UNION ALL
SELECT 'sale_event', 'primary_key:sale_id', count(*) FILTER (WHERE sale_id IS NULL OR sale_id IN (SELECT sale_id FROM wh_sale_event GROUP BY 1 HAVING count(*) > 1)) FROM wh_sale_event
UNION ALL
SELECT 'item', 'foreign_key:artist_id', count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM wh_artist WHERE artist_id IS NOT NULL)) FROM wh_item
UNION ALL
SELECT 'item_genre', 'foreign_key:item_id', count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM wh_item WHERE item_id IS NOT NULL)) FROM wh_item_genre
UNION ALL
SELECT 'item_genre', 'foreign_key:genre_id', count(*) FILTER (WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM wh_genre WHERE genre_id IS NOT NULL)) FROM wh_item_genre
UNION ALL
SELECT 'sale_event', 'foreign_key:item_id', count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM wh_item WHERE item_id IS NOT NULL)) FROM wh_sale_event
UNION ALL
SELECT 'sale_event', 'foreign_key:country_id', count(*) FILTER (WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM wh_country WHERE country_id IS NOT NULL)) FROM wh_sale_event
