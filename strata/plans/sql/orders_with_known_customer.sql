SELECT * FROM book_orders o
WHERE EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = o.customer_id)
