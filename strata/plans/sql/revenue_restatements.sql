-- Every delivery's state of all orders, compared with the state before it.
WITH deliveries AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, landing_file) AS n
  FROM (SELECT DISTINCT landed_at, landing_file FROM book_orders)),
delivered AS (
  SELECT o.order_id, o.order_timestamp, coalesce(o.total, 0) AS total, d.n,
         row_number() OVER (PARTITION BY o.order_id, d.n ORDER BY o.order_timestamp DESC NULLS LAST, o.total DESC NULLS LAST) AS rn
  FROM book_orders o JOIN deliveries d ON o.landed_at = d.landed_at AND o.landing_file = d.landing_file),
versions AS (
  SELECT *, lead(n) OVER (PARTITION BY order_id ORDER BY n) AS replaced FROM delivered WHERE rn = 1),
reported AS (
  SELECT d.n, CAST(to_timestamp(v.order_timestamp) AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS orders, sum(v.total) AS revenue
  FROM deliveries d JOIN versions v ON v.n <= d.n AND (v.replaced IS NULL OR v.replaced > d.n)
  WHERE v.order_timestamp IS NOT NULL GROUP BY 1, 2),
states AS (
  SELECT d.landed_at, d.landing_file, days.order_date, d.n, coalesce(r.orders, 0) AS orders, coalesce(r.revenue, 0) AS revenue
  FROM deliveries d CROSS JOIN (SELECT DISTINCT order_date FROM reported) days
  LEFT JOIN reported r ON r.n = d.n AND r.order_date = days.order_date),
compared AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(revenue, 1, 0) OVER w AS revenue_before
  FROM states WINDOW w AS (PARTITION BY order_date ORDER BY n))
SELECT landed_at, landing_file, order_date, CAST(orders_before AS BIGINT) AS orders_before, CAST(orders AS BIGINT) AS orders_after,
       CAST(revenue_before AS BIGINT) AS revenue_before, CAST(revenue AS BIGINT) AS revenue_after
FROM compared WHERE orders <> orders_before OR revenue <> revenue_before
