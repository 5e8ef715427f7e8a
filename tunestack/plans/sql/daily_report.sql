WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rep AS (SELECT CAST(max(sale_time) AS DATE) AS d FROM sales),
ds AS (
  SELECT s.* FROM sales s, rep WHERE s.sale_time >= rep.d AND s.sale_time < rep.d + 1
),
links AS (SELECT DISTINCT item_id, genre_id FROM wh_item_genre),
named AS (
  SELECT ds.sale_id, ds.amount, ds.item_id, i.item_name, i.item_type_id, ar.artist_name AS artist,
         c.country
  FROM ds
  LEFT JOIN wh_item i ON i.item_id = ds.item_id
  LEFT JOIN wh_artist ar ON ar.artist_id = i.artist_id
  LEFT JOIN wh_country c ON c.country_id = ds.country_id
),
genre_rows AS (
  SELECT n.item_name, n.item_type_id, g.genre
  FROM named n JOIN links l ON l.item_id = n.item_id JOIN wh_genre g ON g.genre_id = l.genre_id
),
sections AS (
  SELECT 1 AS section_no, 'key_metrics' AS section, 1 AS rank, 'items_sold' AS label,
         CAST(count(DISTINCT sale_id) AS DOUBLE) AS value, NULL AS detail, FALSE AS money
  FROM ds
  UNION ALL
  SELECT 1, 'key_metrics', 2, 'income', CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100, NULL, TRUE
  FROM ds
  UNION ALL
  SELECT 2, 'top_artists_by_sales', rank, artist, sales, NULL, FALSE FROM (
    SELECT artist, count(*) AS sales, row_number() OVER (ORDER BY count(*) DESC, artist) AS rank
    FROM named WHERE artist IS NOT NULL GROUP BY artist) WHERE rank <= 5
  UNION ALL
  SELECT 3, 'top_artists_by_revenue', rank, artist, cents / 100, NULL, TRUE FROM (
    SELECT artist, CAST(sum(amount) AS DOUBLE) AS cents,
           row_number() OVER (ORDER BY sum(amount) DESC, artist) AS rank
    FROM named WHERE artist IS NOT NULL GROUP BY artist) WHERE rank <= 5
  UNION ALL
  SELECT 4, 'top_albums_by_sales', rank, item_name, sales, NULL, FALSE FROM (
    SELECT item_name, count(*) AS sales,
           row_number() OVER (ORDER BY count(*) DESC, item_name) AS rank
    FROM named WHERE item_type_id = 1 GROUP BY item_name) WHERE rank <= 5
  UNION ALL
  SELECT 5, 'top_albums_by_revenue', rank, item_name, cents / 100, NULL, TRUE FROM (
    SELECT item_name, CAST(sum(amount) AS DOUBLE) AS cents,
           row_number() OVER (ORDER BY sum(amount) DESC, item_name) AS rank
    FROM named WHERE item_type_id = 1 GROUP BY item_name) WHERE rank <= 5
  UNION ALL
  SELECT 6, 'top_tracks_by_sales', rank, item_name, sales, NULL, FALSE FROM (
    SELECT item_name, count(*) AS sales,
           row_number() OVER (ORDER BY count(*) DESC, item_name) AS rank
    FROM named WHERE item_type_id = 2 GROUP BY item_name) WHERE rank <= 5
  UNION ALL
  SELECT 7, 'top_tracks_by_revenue', rank, item_name, cents / 100, NULL, TRUE FROM (
    SELECT item_name, CAST(sum(amount) AS DOUBLE) AS cents,
           row_number() OVER (ORDER BY sum(amount) DESC, item_name) AS rank
    FROM named WHERE item_type_id = 2 GROUP BY item_name) WHERE rank <= 5
  UNION ALL
  SELECT 8, 'top_genres_by_sales', rank, genre, sales, NULL, FALSE FROM (
    SELECT genre, count(*) AS sales, row_number() OVER (ORDER BY count(*) DESC, genre) AS rank
    FROM genre_rows GROUP BY genre) WHERE rank <= 5
  UNION ALL
  SELECT 9, 'top_albums_with_genres', rank, item_name, sales, genres, FALSE FROM (
    SELECT item_name, max(n) AS sales,
           array_to_string(list_sort(list_distinct(list(genre)))[1:3], ', ') AS genres,
           row_number() OVER (ORDER BY max(n) DESC, item_name) AS rank
    FROM (SELECT item_name, genre, count(*) AS n FROM genre_rows WHERE item_type_id = 1
          GROUP BY 1, 2)
    GROUP BY item_name) WHERE rank <= 5
  UNION ALL
  SELECT 10, 'top_tracks_with_genres', rank, item_name, sales, genres, FALSE FROM (
    SELECT item_name, max(n) AS sales,
           array_to_string(list_sort(list_distinct(list(genre)))[1:3], ', ') AS genres,
           row_number() OVER (ORDER BY max(n) DESC, item_name) AS rank
    FROM (SELECT item_name, genre, count(*) AS n FROM genre_rows WHERE item_type_id = 2
          GROUP BY 1, 2)
    GROUP BY item_name) WHERE rank <= 5
  UNION ALL
  SELECT 11, 'country_top_artist', rank, country, sales, top_artist, FALSE FROM (
    SELECT country, sum(n) AS sales, first(artist ORDER BY n DESC, artist) AS top_artist,
           row_number() OVER (ORDER BY sum(n) DESC, country) AS rank
    FROM (SELECT country, artist, count(*) AS n FROM named
          WHERE country IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
    GROUP BY country) WHERE rank <= 10
)
SELECT rep.d AS report_date, CAST(section_no AS INTEGER) AS section_no, section,
       CAST(rank AS INTEGER) AS rank, label, CAST(value AS DOUBLE) AS value,
       CASE WHEN money
            THEN format('{:,}', CAST(floor(value) AS BIGINT)) || '.'
                 || split_part(CAST(CAST(value AS DOUBLE) AS VARCHAR), '.', 2)
            ELSE format('{:,}', CAST(value AS BIGINT)) END AS display,
       CAST(detail AS VARCHAR) AS detail
FROM sections, rep
