WITH cur AS (
  SELECT order_id, total
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST, total DESC NULLS LAST) AS rn
        FROM book_orders)
  WHERE rn = 1),
bands(band, low, high) AS (
  VALUES ('refund', NULL, 0), ('small', 0, 50), ('medium', 50, 200), ('large', 200, 10000), ('exceptional', 10000, NULL))
SELECT cur.order_id, cur.total, bands.band
FROM cur RIGHT JOIN bands ON cur.total IS NOT NULL AND (low IS NULL OR total >= low) AND (high IS NULL OR total < high)
