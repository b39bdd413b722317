WITH named AS (
  SELECT customer_id, updated, CASE WHEN json_valid(profile) THEN lower(trim(json_extract_string(profile, '$.address.country'), ' ')) END AS country
  FROM customer_records),
coded AS (
  SELECT customer_id, updated, CASE country WHEN 'brasil' THEN 'BR' WHEN 'colombia' THEN 'CO' WHEN 'ecuador' THEN 'EC' WHEN 'españa' THEN 'ES'
         WHEN 'holanda' THEN 'NL' WHEN 'india' THEN 'IN' WHEN 'italia' THEN 'IT' WHEN 'suiza' THEN 'CH' WHEN 'turquia' THEN 'TR' END AS code
  FROM named),
newest AS (
  SELECT customer_id, code,
         row_number() OVER (PARTITION BY customer_id ORDER BY code IS NULL, updated DESC NULLS LAST, code) AS rn
  FROM coded)
SELECT customer_id,
       coalesce(code, (['EC', 'IT', 'TR', 'ES', 'CO', 'CH', 'NL', 'IN', 'BR'])[
         1 + CAST((CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) * 9) // 4294967296 AS BIGINT)]) AS iso_code,
       code IS NULL AS drawn
FROM newest WHERE rn = 1
