-- Items purchased more than sold in 2016: a full join unioned with a left join.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
p AS (SELECT l.stock_item_id, sum(l.ordered_outers) AS p FROM purchase_order_lines l JOIN purchase_orders o USING (purchase_order_id)
      WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01' GROUP BY 1),
s AS (SELECT l.stock_item_id, sum(l.quantity) AS s FROM cl l JOIN sales_orders o USING (order_id)
      WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01' GROUP BY 1),
u AS (SELECT p.stock_item_id, p.p, s.s FROM p FULL JOIN s ON p.stock_item_id = s.stock_item_id
      UNION
      SELECT s.stock_item_id, p.p, s.s FROM s LEFT JOIN p ON p.stock_item_id = s.stock_item_id)
SELECT stock_item_id, CAST(coalesce(p, 0) AS BIGINT) AS imports_amount, CAST(coalesce(s, 0) AS BIGINT) AS sales_amount
FROM u WHERE coalesce(p, 0) > coalesce(s, 0)
