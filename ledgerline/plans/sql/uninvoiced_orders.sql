-- Orders no invoice refers to, with days open up to 2016-05-31.
SELECT order_id, customer_id, order_date, CAST(date_diff('day', order_date, DATE '2016-05-31') AS INTEGER) AS days_open
FROM sales_orders WHERE order_id NOT IN (SELECT order_id FROM invoices WHERE order_id IS NOT NULL)
