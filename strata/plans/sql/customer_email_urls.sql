SELECT email,
       CASE WHEN instr(email, '@') > 0 THEN 'https://www.' || split_part(email, '@', 2) END AS domain
FROM customer_records
