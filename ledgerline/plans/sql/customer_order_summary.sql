-- Per customer: first and last order date, orders, current lines and revenue.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
po AS (SELECT order_id, count(*) AS lines, sum(quantity * unit_price) AS revenue FROM cl GROUP BY 1)
SELECT o.customer_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date, count(*) AS orders,
       CAST(coalesce(sum(po.lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(po.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM sales_orders o LEFT JOIN po USING (order_id) GROUP BY 1
