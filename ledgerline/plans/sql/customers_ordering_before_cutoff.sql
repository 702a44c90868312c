-- Customers whose last order is before 2016-01-01.
SELECT c.customer_id, c.customer_name FROM customer_accounts c
WHERE c.customer_id IN (SELECT customer_id FROM sales_orders GROUP BY customer_id HAVING max(order_date) < DATE '2016-01-01')
