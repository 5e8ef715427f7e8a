WITH flat AS (
  SELECT poll_id, timezone('UTC', CAST(polled_at AS TIMESTAMPTZ)) AS polled_at,
         CAST(i - 1 AS INTEGER) AS item_pos, items[i] AS it
  FROM (SELECT *, generate_subscripts(items, 1) AS i FROM feed_events WHERE event_type = 'sale')
)
SELECT poll_id, item_pos, it.amount_paid_usd,
       CAST(trunc(it.amount_paid_usd * 100) AS BIGINT) AS cents
FROM flat WHERE it.item_type IN ('a', 't')
