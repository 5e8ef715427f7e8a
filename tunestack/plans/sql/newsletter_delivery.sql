WITH span AS (
  SELECT CAST(min(timezone('UTC', CAST(sale_time AS TIMESTAMPTZ))) AS DATE) AS lo,
         CAST(max(timezone('UTC', CAST(sale_time AS TIMESTAMPTZ))) AS DATE) AS hi
  FROM wh_sale_event
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date FROM span),
subscribed AS (
  SELECT email, min(timezone('UTC', CAST(submitted_at AS TIMESTAMPTZ))) AS since FROM signups
  WHERE regexp_full_match(email, '[A-Za-z0-9._%-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') GROUP BY email
)
SELECT report_date, email AS subscriber_email
FROM days JOIN subscribed ON since < report_date + INTERVAL 33 HOUR
