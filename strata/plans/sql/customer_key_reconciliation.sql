WITH o AS (SELECT customer_id, count(*) AS n FROM book_orders WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, count(*) AS n FROM customer_records GROUP BY 1)
SELECT coalesce(o.customer_id, c.customer_id) AS customer_id, o.n IS NOT NULL AS in_orders,
       c.n IS NOT NULL AS in_customers, coalesce(o.n, 0) AS order_rows, coalesce(c.n, 0) AS record_rows
FROM o FULL OUTER JOIN c ON o.customer_id = c.customer_id
