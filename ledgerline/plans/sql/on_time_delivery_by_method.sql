-- On-time share of delivered invoices per delivery method and order year.
WITH j AS (SELECT i.delivery_method_id, CAST(year(o.order_date) AS INTEGER) AS year, i.confirmed_delivery_time, o.expected_delivery_date
           FROM invoices i JOIN sales_orders o ON o.order_id = i.order_id WHERE i.order_id IS NOT NULL),
a AS (SELECT delivery_method_id, year, count(*) AS invoices, count(confirmed_delivery_time) AS delivered,
             count(*) FILTER (WHERE CAST(confirmed_delivery_time AS DATE) <= expected_delivery_date) AS on_time
      FROM j GROUP BY 1, 2)
SELECT delivery_method_id, year, invoices, delivered, on_time,
       CASE WHEN delivered > 0 THEN CAST(on_time AS DOUBLE) / delivered END AS on_time_rate FROM a
