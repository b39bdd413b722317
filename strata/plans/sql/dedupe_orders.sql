WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1)
SELECT * FROM cur
