-- Invoices with the money total of their order's current lines.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
t AS (SELECT order_id, sum(quantity * unit_price) AS tot FROM cl GROUP BY 1)
SELECT i.*, CAST(t.tot AS DECIMAL(18,2)) AS order_total FROM invoices i LEFT JOIN t ON t.order_id = i.order_id
