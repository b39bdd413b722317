WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1)
SELECT CAST(to_timestamp(order_timestamp) AT TIME ZONE 'UTC' AS DATE) AS order_date,
       count(*) AS orders, CAST(sum(total) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customer_id) AS buyers
FROM cur WHERE order_timestamp IS NOT NULL
GROUP BY 1
