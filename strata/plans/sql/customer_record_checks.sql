WITH r AS (
  SELECT trim(email, ' ') AS e, profile, updated FROM customer_records),
f AS (
  SELECT (e IS NULL OR e = '') AS email_missing,
         (e IS NOT NULL AND e <> '' AND NOT regexp_full_match(e, '[^@]+@[^@]+')) AS email_form,
         (profile IS NULL OR profile = '') AS profile_missing,
         (profile IS NOT NULL AND profile <> '' AND NOT CASE WHEN json_valid(profile) THEN json_type(profile) = 'OBJECT' ELSE false END) AS profile_invalid,
         updated IS NULL AS updated_missing
  FROM r)
SELECT 'email_missing' AS reason, count(*) FILTER (WHERE email_missing) AS rows FROM f
UNION ALL SELECT 'email_form', count(*) FILTER (WHERE email_form) FROM f
UNION ALL SELECT 'profile_missing', count(*) FILTER (WHERE profile_missing) FROM f
UNION ALL SELECT 'profile_invalid', count(*) FILTER (WHERE profile_invalid) FROM f
UNION ALL SELECT 'updated_missing', count(*) FILTER (WHERE updated_missing) FROM f
UNION ALL SELECT 'total', count(*) FROM f
