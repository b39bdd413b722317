WITH split_lines AS (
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
per_export AS (
  SELECT book_id, export_file, price
  FROM (SELECT *, row_number() OVER (PARTITION BY book_id, export_file ORDER BY line_no DESC) AS rn FROM valid)
  WHERE rn = 1),
chained AS (
  SELECT book_id, export_file, price, lag(price) OVER (PARTITION BY book_id ORDER BY export_file) AS old_price
  FROM per_export)
SELECT book_id, export_file, old_price, price AS new_price
FROM chained WHERE old_price IS NOT NULL AND old_price <> price
