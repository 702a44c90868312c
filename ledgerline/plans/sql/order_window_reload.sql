-- The orders target after reloading the eight days from 2014-07-01.
WITH o AS (SELECT * FROM sales_orders WHERE order_date BETWEEN DATE '2014-07-01' AND DATE '2014-07-08')
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date,
       CAST(count(*) OVER (PARTITION BY order_date) AS INTEGER) AS order_total, customer_id
FROM o
