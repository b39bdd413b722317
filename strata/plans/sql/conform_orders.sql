SELECT order_id, to_timestamp(order_timestamp) AS order_timestamp, CAST(customer_id AS VARCHAR) AS customer_id,
       TRY_CAST(quantity AS INTEGER) AS quantity, TRY_CAST(total AS INTEGER) AS total,
       list_transform(books, lambda b: CASE WHEN b IS NOT NULL THEN
           {'book_id': b.book_id, 'quantity': TRY_CAST(b.quantity AS INTEGER), 'subtotal': TRY_CAST(b.subtotal AS DOUBLE)} END) AS books,
       landing_file, landed_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ExtractedAt
FROM book_orders
