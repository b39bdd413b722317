SELECT * FROM customer_records
WHERE customer_id NOT IN (SELECT customer_id FROM book_orders WHERE customer_id IS NOT NULL)
