WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1),
act AS (
  SELECT DISTINCT customer_id,
         date_trunc('month', CAST(to_timestamp(order_timestamp) AT TIME ZONE 'UTC' AS DATE)) AS month
  FROM cur WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT CAST(coh.cohort_month AS DATE) AS cohort_month,
       CAST(datediff('month', coh.cohort_month, act.month) AS INTEGER) AS months_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM act JOIN coh USING (customer_id) JOIN sizes s ON s.cohort_month = coh.cohort_month
GROUP BY 1, 2
