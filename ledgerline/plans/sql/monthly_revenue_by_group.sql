-- Units and revenue per stock group and month.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
g AS (SELECT DISTINCT stock_item_id, stock_group_id, stock_group_name FROM stock_item_groups)
SELECT g.stock_group_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM cl l JOIN sales_orders o USING (order_id) JOIN g USING (stock_item_id) GROUP BY 1, 2
