SELECT 'sale_event' AS table_name, count(*) AS "rows" FROM wh_sale_event
UNION ALL SELECT 'item_genre', count(*) FROM wh_item_genre
UNION ALL SELECT 'item', count(*) FROM wh_item
UNION ALL SELECT 'artist', count(*) FROM wh_artist
UNION ALL SELECT 'genre', count(*) FROM wh_genre
UNION ALL SELECT 'country', count(*) FROM wh_country
UNION ALL SELECT 'item_type', 2
UNION ALL SELECT 'subscribers', 0
