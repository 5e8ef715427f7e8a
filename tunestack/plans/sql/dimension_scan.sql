SELECT 'genre' AS dimension, genre AS name, genre_id AS id FROM wh_genre
UNION ALL SELECT 'artist', artist_name, artist_id FROM wh_artist
UNION ALL SELECT 'country', country, country_id FROM wh_country
UNION ALL SELECT 'item', item_name, item_id FROM wh_item
