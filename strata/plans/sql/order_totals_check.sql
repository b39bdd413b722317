WITH d AS (SELECT DISTINCT * FROM book_orders),
s AS (
  SELECT order_id, landing_file, quantity, total,
         coalesce(list_sum(list_transform(books, lambda x: coalesce(x.quantity, 0))), 0) AS line_qty,
         coalesce(list_sum(list_transform(books, lambda x: coalesce(x.subtotal, 0))), 0) AS line_total
  FROM d)
SELECT order_id, landing_file, quantity, CAST(line_qty AS BIGINT) AS line_qty, total, CAST(line_total AS BIGINT) AS line_total,
       coalesce(quantity = line_qty, false) AS qty_ok, coalesce(total = line_total, false) AS total_ok
FROM s
WHERE NOT (coalesce(quantity = line_qty, false) AND coalesce(total = line_total, false))
