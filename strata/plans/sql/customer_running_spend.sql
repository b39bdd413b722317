WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1)
SELECT order_id, customer_id, to_timestamp(order_timestamp) AS order_time,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(sum(coalesce(total, 0)) OVER w AS BIGINT) AS running_spend
FROM cur
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
