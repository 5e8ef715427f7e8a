WITH sold AS (
  SELECT lower(ar.artist_name) AS artist, count(*) AS sales
  FROM wh_sale_event JOIN wh_item USING (item_id) JOIN wh_artist ar USING (artist_id) GROUP BY 1
),
good AS (
  SELECT DISTINCT lower(artist) AS artist FROM similar_responses
  WHERE json_valid(body) AND json_array_length(CASE WHEN json_valid(body) THEN body END, '$.similarartists.artist') > 0
),
marked AS (SELECT artist, sales, artist IN (SELECT artist FROM good) AS covered FROM sold)
SELECT artist, sales, covered, avg(CAST(covered AS INTEGER)) OVER () AS coverage FROM marked
