WITH active AS (
  SELECT customer_id FROM customer_records WHERE updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION
  SELECT customer_id FROM book_orders WHERE order_timestamp >= epoch(TIMESTAMPTZ '2025-07-01 00:00:00+00')),
flagged AS (SELECT *, customer_id NOT IN (SELECT customer_id FROM active WHERE customer_id IS NOT NULL) AS erased FROM customer_records)
SELECT customer_id, CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN profile END AS profile, updated, source_file, erased
FROM flagged
