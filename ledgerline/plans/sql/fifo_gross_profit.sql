WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
m AS (SELECT stock_item_id, date_trunc('month', order_date)::DATE AS month, sum(quantity)::BIGINT AS units_sold,
             coalesce(sum(quantity * unit_price), 0) AS revenue
      FROM l JOIN sales_orders USING (order_id) GROUP BY 1, 2),
r AS (SELECT stock_item_id, received_outers::BIGINT * quantity_per_outer AS units, (expected_unit_price_per_outer * 100)::BIGINT AS cents,
             sum(received_outers::BIGINT * quantity_per_outer) OVER (
                 PARTITION BY stock_item_id ORDER BY last_receipt_date NULLS LAST, purchase_order_line_id)::BIGINT AS upto
      FROM purchase_order_lines JOIN stock_items USING (stock_item_id) WHERE received_outers > 0 AND quantity_per_outer > 0),
n AS (SELECT *, sum(units_sold) OVER (PARTITION BY stock_item_id ORDER BY month)::BIGINT AS sold FROM m),
c AS (SELECT n.stock_item_id, month,
             coalesce(sum(least(units, sold - (upto - units)) * coalesce(cents, 0)), 0)::BIGINT AS cents,
             greatest(sold, 0) - coalesce(sum(least(units, sold - (upto - units))) FILTER (cents IS NOT NULL), 0)::BIGINT AS uncosted
      FROM n LEFT JOIN r ON r.stock_item_id = n.stock_item_id AND upto - units < sold GROUP BY n.stock_item_id, month, sold),
d AS (SELECT stock_item_id, month, cents - lag(cents, 1, 0) OVER w AS cents, uncosted - lag(uncosted, 1, 0) OVER w AS uncosted_units
      FROM c WINDOW w AS (PARTITION BY stock_item_id ORDER BY month)),
e AS (SELECT stock_item_id, month, uncosted_units,
             CASE WHEN quantity_per_outer > 0
                  THEN (sign(cents) * ((2 * abs(cents) + quantity_per_outer) // (2 * quantity_per_outer)) * 0.01)::DECIMAL(18, 2) ELSE 0 END AS cost
      FROM d LEFT JOIN stock_items USING (stock_item_id))
SELECT stock_item_id, month, units_sold, revenue, cost, uncosted_units,
       CASE WHEN uncosted_units = 0 THEN revenue - cost END AS gross_profit
FROM m JOIN e USING (stock_item_id, month)
