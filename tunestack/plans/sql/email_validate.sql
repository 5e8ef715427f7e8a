SELECT signup_id, email, CASE WHEN email IS NULL OR email = '' THEN 'empty' WHEN regexp_full_match(email, '[A-Za-z0-9._%-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'valid' ELSE 'invalid' END AS status FROM signups
