SELECT poll_id, timezone('UTC', CAST(polled_at AS TIMESTAMPTZ)) AS polled_at, event_type, items
FROM feed_events WHERE items IS NOT NULL
