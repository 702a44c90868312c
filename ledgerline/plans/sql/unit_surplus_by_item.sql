-- Items whose purchased units exceed units sold in 2016.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
p AS (SELECT l.stock_item_id, sum(l.ordered_outers * si.quantity_per_outer) AS pu FROM purchase_order_lines l
      JOIN purchase_orders o USING (purchase_order_id) JOIN stock_items si USING (stock_item_id)
      WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01' GROUP BY 1),
s AS (SELECT l.stock_item_id, sum(l.quantity) AS su FROM cl l JOIN sales_orders o USING (order_id)
      WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01' GROUP BY 1)
SELECT si.stock_item_id, CAST(coalesce(p.pu, 0) AS BIGINT) AS purchased_units, CAST(coalesce(s.su, 0) AS BIGINT) AS sold_units
FROM stock_items si LEFT JOIN p USING (stock_item_id) LEFT JOIN s USING (stock_item_id)
WHERE coalesce(p.pu, 0) > coalesce(s.su, 0)
