SELECT order_id, order_timestamp, customer_id, quantity, total,
       CASE WHEN u.line IS NOT NULL THEN {'book_id': u.line.book_id, 'quantity': TRY_CAST(u.line.quantity AS INTEGER),
                                          'subtotal': TRY_CAST(u.line.subtotal AS DOUBLE)} END AS line,
       landing_file, landed_at
FROM book_orders
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN books IS NULL OR len(books) = 0 THEN [NULL] ELSE books END) AS line) AS u ON true
