-- The orders target after loading 2014-07-01, 2015-03-02 and 2014-07-01 again.
WITH o AS (SELECT * FROM sales_orders WHERE order_date IN (DATE '2014-07-01', DATE '2015-03-02'))
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date,
       CAST(count(*) OVER (PARTITION BY order_date) AS INTEGER) AS order_total, customer_id
FROM o
