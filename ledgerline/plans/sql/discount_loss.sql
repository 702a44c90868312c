-- Revenue given away in the two default deal periods per item, as a percentage of all-time revenue.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
deals(start_date, end_date, pct) AS (VALUES (DATE '2015-01-01', DATE '2015-03-31', 10), (DATE '2015-03-15', DATE '2015-06-30', 15)),
lo AS (SELECT l.stock_item_id, coalesce(sum(d.pct * l.quantity * l.unit_price / 10), 0) AS loss FROM cl l JOIN sales_orders o USING (order_id)
       JOIN deals d ON o.order_date BETWEEN d.start_date AND d.end_date GROUP BY 1),
rv AS (SELECT stock_item_id, sum(quantity * unit_price) AS revenue FROM cl GROUP BY 1)
SELECT lo.stock_item_id, CAST(lo.loss AS DOUBLE) / CAST(rv.revenue AS DOUBLE) * 100 AS loss_percentage
FROM lo JOIN rv USING (stock_item_id) WHERE rv.revenue <> 0
