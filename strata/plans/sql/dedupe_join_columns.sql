SELECT o.*, c.email, c.profile, c.updated, c.source_file
FROM book_orders o JOIN customer_records c ON o.customer_id = c.customer_id
