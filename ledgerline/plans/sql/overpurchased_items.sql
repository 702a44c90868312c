-- Items purchased and sold in 2015 with more outers purchased than units sold.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
p AS (SELECT l.stock_item_id, sum(l.ordered_outers) AS tp FROM purchase_order_lines l JOIN purchase_orders o USING (purchase_order_id)
      WHERE o.order_date >= DATE '2015-01-01' AND o.order_date < DATE '2016-01-01' GROUP BY 1),
s AS (SELECT l.stock_item_id, sum(l.quantity) AS ts FROM cl l JOIN sales_orders o USING (order_id)
      WHERE o.order_date >= DATE '2015-01-01' AND o.order_date < DATE '2016-01-01' GROUP BY 1)
SELECT p.stock_item_id, CAST(tp AS BIGINT) AS total_purchased, CAST(ts AS BIGINT) AS total_sold
FROM p JOIN s USING (stock_item_id) WHERE tp > ts
