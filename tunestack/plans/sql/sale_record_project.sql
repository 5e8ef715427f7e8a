WITH flat AS (
  SELECT poll_id, timezone('UTC', CAST(polled_at AS TIMESTAMPTZ)) AS polled_at,
         CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS it
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM feed_events WHERE event_type = 'sale')
)
SELECT poll_id, item_pos, it.amount_paid_usd, it.country, it.artist_name AS artist,
       timezone('UTC', to_timestamp(floor(it.utc_date))) AS at,
       CASE it.item_type WHEN 'a' THEN 'album' ELSE 'track' END AS type, it.art_url AS image,
       CASE WHEN starts_with(it.url, '//') THEN 'https:' || it.url ELSE it.url END AS url
FROM flat WHERE it.item_type IN ('a', 't')
