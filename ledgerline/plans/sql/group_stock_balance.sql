-- Purchase lines paired with sale lines per item, as the report's definition pairs them, then summed per group.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
pl AS (SELECT l.stock_item_id, l.ordered_outers FROM purchase_order_lines l JOIN purchase_orders o USING (purchase_order_id)),
sl AS (SELECT l.stock_item_id, l.quantity FROM cl l JOIN sales_orders o USING (order_id)),
g AS (SELECT DISTINCT stock_item_id, stock_group_id, stock_group_name FROM stock_item_groups),
t AS (SELECT g.stock_group_name, sum(CAST(pl.ordered_outers AS DECIMAL(12,0))) AS pur, sum(CAST(sl.quantity AS DECIMAL(12,0))) AS sol
      FROM pl JOIN sl USING (stock_item_id) JOIN g USING (stock_item_id) GROUP BY 1)
SELECT stock_group_name, CAST(pur AS DECIMAL(22,0)) AS quantity_purchased, CAST(sol AS DECIMAL(22,0)) AS quantity_sold,
       CAST(pur - sol AS DECIMAL(23,0)) AS remaining_quantity FROM t
