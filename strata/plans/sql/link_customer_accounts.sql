WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email FROM customer_records WHERE trim(email, ' ') <> ''),
reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM customer_records
  UNION
  SELECT r.customer_id, b.customer_id FROM reached r JOIN held a ON a.customer_id = r.other JOIN held b ON b.email = a.email),
grouped AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
