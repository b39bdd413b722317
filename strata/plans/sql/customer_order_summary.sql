WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1)
SELECT customer_id, count(*) AS orders, CAST(coalesce(sum(total), 0) AS BIGINT) AS spend,
       to_timestamp(min(order_timestamp)) AS first_order, to_timestamp(max(order_timestamp)) AS last_order
FROM cur WHERE customer_id IS NOT NULL
GROUP BY customer_id
