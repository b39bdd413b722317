WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1), lines AS (
  SELECT order_id, customer_id, order_timestamp, u.pos AS line_no,
         u.line.book_id AS book_id, u.line.quantity AS quantity, u.line.subtotal AS subtotal
  FROM cur, (SELECT unnest(books) AS line, generate_subscripts(books, 1) AS pos) AS u),
ob AS (SELECT DISTINCT order_id, book_id FROM lines WHERE book_id IS NOT NULL),
pairs AS (
  SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS orders
  FROM ob a JOIN ob b ON a.order_id = b.order_id AND a.book_id < b.book_id
  GROUP BY 1, 2),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY orders DESC, book_a, book_b) AS INTEGER) AS rank, * FROM pairs)
SELECT rank, book_a, book_b, orders FROM ranked WHERE rank <= 100
