WITH v AS (SELECT signup_id, email, submitted_at, CASE WHEN email IS NULL OR email = '' THEN 'empty' WHEN regexp_full_match(email, '[A-Za-z0-9._%-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'valid' ELSE 'invalid' END AS status FROM signups),
f AS (SELECT first(signup_id ORDER BY submitted_at, signup_id) AS signup_id FROM v WHERE status = 'valid' GROUP BY email)
SELECT v.signup_id, v.email,
  CASE WHEN v.status <> 'valid' THEN v.status WHEN f.signup_id IS NOT NULL THEN 'added' ELSE 'already' END AS outcome
FROM v LEFT JOIN f ON f.signup_id = v.signup_id
