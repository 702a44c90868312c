-- The orders target after loading every order date.
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date,
       CAST(count(*) OVER (PARTITION BY order_date) AS INTEGER) AS order_total, customer_id
FROM sales_orders
