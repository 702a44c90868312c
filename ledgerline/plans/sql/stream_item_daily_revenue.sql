-- Units and revenue per item and order date after the whole order line stream.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT l.stock_item_id, o.order_date, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM cl l JOIN sales_orders o USING (order_id) GROUP BY 1, 2
