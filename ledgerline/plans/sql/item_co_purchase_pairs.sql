-- Item pairs bought together in at least 50 orders.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
b AS (SELECT DISTINCT order_id, stock_item_id FROM cl)
SELECT x.stock_item_id AS item_a, y.stock_item_id AS item_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.stock_item_id < y.stock_item_id
GROUP BY 1, 2 HAVING count(*) >= 50
