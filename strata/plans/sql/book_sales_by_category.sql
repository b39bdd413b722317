WITH cur AS (
  SELECT order_id, order_timestamp, customer_id, quantity, total, books, landing_file, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1), lines AS (
  SELECT order_id, customer_id, order_timestamp, u.pos AS line_no,
         u.line.book_id AS book_id, u.line.quantity AS quantity, u.line.subtotal AS subtotal
  FROM cur, (SELECT unnest(books) AS line, generate_subscripts(books, 1) AS pos) AS u), split_lines AS (
  SELECT export_file, line_no,
         regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1) AS raw
  FROM book_export_lines
  WHERE line_no <> 1 AND trim(line, ' ') <> ''),
cleaned AS (
  SELECT export_file, line_no, len(raw) AS n,
         list_transform(raw, lambda x: nullif(trim(
             CASE WHEN len(trim(x, ' ')) >= 2 AND starts_with(trim(x, ' '), '"') AND ends_with(trim(x, ' '), '"')
                  THEN replace(trim(x, ' ')[2:-2], '""', '"') ELSE trim(x, ' ') END, ' '), '')) AS f
  FROM split_lines),
parsed AS (
  SELECT export_file, line_no, f[1] AS book_id, f[2] AS title, f[3] AS author, f[4] AS category,
         CASE WHEN n <> 5 THEN 'field_count'
              WHEN f[1] IS NULL THEN 'book_id'
              WHEN NOT coalesce(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'), false) THEN 'price'
         END AS reason,
         f[5] AS price_text
  FROM cleaned),
valid AS (
  SELECT export_file, line_no, book_id, title, author, category, CAST(price_text AS DOUBLE) AS price
  FROM parsed WHERE reason IS NULL),
catalog AS (
  SELECT book_id, title, author, category, price
  FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY export_file DESC, line_no DESC) AS rn FROM valid)
  WHERE rn = 1)
SELECT c.category, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.subtotal) AS BIGINT) AS revenue, count(DISTINCT l.order_id) AS orders
FROM lines l LEFT JOIN catalog c ON l.book_id = c.book_id
GROUP BY c.category
