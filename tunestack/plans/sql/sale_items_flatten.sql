WITH flat AS (
  SELECT poll_id, timezone('UTC', CAST(polled_at AS TIMESTAMPTZ)) AS polled_at,
         CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS it
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM feed_events WHERE event_type = 'sale')
)
SELECT poll_id, polled_at, item_pos, it.amount_paid_usd, it.country, it.artist_name,
       it.utc_date, it.item_type, it.url, it.art_url
FROM flat
