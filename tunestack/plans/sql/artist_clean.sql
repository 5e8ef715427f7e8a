WITH all_items AS (SELECT unnest(items) AS it FROM feed_events),
names AS (SELECT DISTINCT it.artist_name AS artist_name FROM all_items WHERE it.artist_name IS NOT NULL)
SELECT artist_name,
  CASE WHEN regexp_matches(artist_name, '[^\x00-\x{FF}]') THEN NULL
       WHEN lower(artist_name) IN ('various artists', 'various', 'various artist', 'vaarious') THEN NULL
       WHEN contains(artist_name, 'ft.') THEN split_part(artist_name, ' ft.', 1)
       WHEN contains(artist_name, 'featuring') THEN split_part(artist_name, ' featuring', 1)
       ELSE artist_name END AS clean_artist
FROM names
