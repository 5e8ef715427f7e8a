WITH flat AS (
  SELECT poll_id, timezone('UTC', CAST(polled_at AS TIMESTAMPTZ)) AS polled_at,
         CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS it
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM feed_events WHERE event_type = 'sale')
),
ids AS (
  SELECT DISTINCT it.amount_paid_usd, it.country, it.artist_name, it.utc_date, it.item_type, it.url, it.art_url
  FROM flat WHERE it.item_type IN ('a', 't') AND it.utc_date IS NOT NULL
)
SELECT timezone('UTC', to_timestamp(floor(utc_date / 300) * 300)) AS window_start,
       timezone('UTC', to_timestamp(floor(utc_date / 300) * 300 + 300)) AS window_end,
       count(*) AS sales
FROM ids GROUP BY 1, 2
