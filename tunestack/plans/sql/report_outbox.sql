WITH sales AS (
  SELECT sale_id, timezone('UTC', CAST(sale_time AS TIMESTAMPTZ)) AS sale_time, amount, item_id,
         country_id
  FROM wh_sale_event
),
rep AS (SELECT CAST(max(sale_time) AS DATE) AS d FROM sales)
SELECT DISTINCT s.email AS subscriber_email, rep.d AS report_date,
       'Daily sales report ' || strftime(rep.d, '%d-%m-%Y') AS subject
FROM signups s, rep WHERE CASE WHEN s.email IS NULL OR s.email = '' THEN 'empty' WHEN regexp_full_match(s.email, '[A-Za-z0-9._%-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'valid' ELSE 'invalid' END = 'valid'
